"""Binary quantization of randomly rotated vectors for estimating cosine similarity.

The estimator and its error bound follow Gao and Long, "RaBitQ: Quantizing High-Dimensional
Vectors with a Theoretical Error Bound for Approximate Nearest Neighbor Search" (2024).
"""

import math
from typing import NamedTuple

import numpy as np

_QUANTIZATION_LEVELS = 127


class Codes(NamedTuple):
    """Quantized unit vectors, one per row.

    ``signs`` are the packed sign bits of the rotated vector, and ``factor`` is the cosine between
    that vector and its signs. ``levels * step`` is the rotated vector stochastically rounded to
    int8 precision; estimates use its dot product with other vectors' signs.
    """

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        """Return the codes at the given row indices."""
        return Codes(*(field[indices] for field in self))


class Tables(NamedTuple):
    """LSH parameters: candidate pairs match on all ``bits`` signs in any of ``count`` tables."""

    count: int
    bits: int

    @classmethod
    def sized(
        cls, num_vectors: int, bucket_size: int, threshold: float, miss: float
    ) -> "Tables":
        """Size the tables for ``bucket_size`` and a false negative rate ``miss`` at ``threshold``."""
        bits = math.ceil(math.log2(max(num_vectors / bucket_size, 1)))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            (
                1
                if collision_prob == 1
                else math.ceil(math.log(miss) / math.log1p(-collision_prob))
            ),
            bits,
        )


class Rotation:
    """Random rotation and LSH hyperplanes for one vector length, seeded alike in every task."""

    def __init__(self, length: int, tables: Tables, seed: int):
        rng = np.random.RandomState([seed, length])
        self._tables = tables
        self._width = 64 * math.ceil(length / 64)
        self._dither = rng.uniform(size=self._width)
        q, r = np.linalg.qr(rng.normal(size=(self._width, length)))
        self._rotation = (q * np.sign(np.diag(r))).T
        # Drawn independently of the rotation so that candidate selection does not bias estimates.
        self._planes = rng.normal(size=(length, tables.count * tables.bits))

    def encode(self, vectors: np.ndarray) -> Codes:
        """Normalize, rotate and quantize vectors."""
        vectors = rescale_vectors(vectors)
        rotated = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self._rotation
        )
        step = np.abs(rotated).max(axis=1) / _QUANTIZATION_LEVELS
        levels = np.floor(rotated / step[:, None] + self._dither).clip(
            -_QUANTIZATION_LEVELS, _QUANTIZATION_LEVELS
        )
        factor = np.abs(rotated).sum(axis=1) / math.sqrt(self._width)
        return Codes(
            np.packbits(rotated > 0, axis=1), factor, levels.astype(np.int8), step
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each LSH table."""
        sign_bits = (rescale_vectors(vectors) @ self._planes > 0).reshape(
            len(vectors), *self._tables
        )
        return sign_bits @ (1 << np.arange(self._tables.bits))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, which is exact and keeps squares in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def estimate_cosines(left: Codes, right: Codes) -> np.ndarray:
    """Return unbiased cosine similarity estimates for every pair of left and right vectors."""
    signs = 2 * np.unpackbits(left.signs, axis=1).astype(np.float32) - 1
    scale = np.outer(1 / (left.factor * math.sqrt(signs.shape[1])), right.step)
    return signs @ right.levels.T.astype(np.float32) * scale


def compute_error_margins(
    left: Codes, right: Codes, threshold: float, miss: float
) -> np.ndarray:
    """Bound each pair's underestimation error, given a true cosine of at least ``threshold``.

    The sign quantization and rounding errors are both sub-Gaussian, so their sum exceeds this
    margin with probability at most ``miss``.
    """
    sign_variance = (
        (1 / left.factor**2 - 1) * (1 - threshold**2) / (right.levels.shape[1] - 1)
    )
    return np.sqrt(-2 * math.log(miss) * np.add.outer(sign_variance, right.step**2 / 4))
