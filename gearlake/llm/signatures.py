"""MinHash signatures of word shingles, LSH banding, and a sequential test to prune candidate pairs.

The test is BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search" (2012), applied to signatures that keep one byte of each hash.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gearlake.llm.arrays import run_start_mask, expand_sizes, sizes_to_offsets
from gearlake.llm.words import HASH_BASES, rabin_karp, mix64, split_words, hash_words

# Probability that two signature bytes match even though the underlying hashes differ.
_COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their shingles is at least ``percent / 100``. A
    pair exactly at the threshold is missed with probability at most ``miss_probability``, split
    evenly between banding and the sequential test. The test compares ``batch`` hashes at a time.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    hashes: int = 384
    batch: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the percentage must lie in (0, 100), the probability in (0, 1)"
            )
        if self.shingle_words < 1 or self.hashes % self.batch:
            raise ValueError("a shingle needs a word, and a signature whole batches")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, hashes per band)`` for the widest bands that meet the recall target."""
        for width in range(min(self.hashes, 64), 0, -1):
            log_band_miss_prob = math.log1p(-((self.percent / 100) ** width))
            bands = math.ceil(math.log(self.miss_probability / 2) / log_band_miss_prob)
            if bands * width <= self.hashes:
                return bands, width
        raise ValueError(
            f"{self.hashes} hashes are too few for so low a miss probability"
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative matches a pair needs after each batch to avoid pruning.

        With a uniform prior on the similarity, the match rate after ``m`` matches in ``n`` is
        Beta(m + 1, n - m + 1), truncated below at the collision probability. Its mass above ``p``
        is P(Binomial(n + 1, p) <= m). A pair is pruned when its posterior probability of reaching
        the threshold is below a bound; scaling that by ``1 - p`` also bounds the miss rate.
        """
        match_rate = (
            _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * self.percent / 100
        )
        sample_sizes = range(self.batch, self.hashes + 1, self.batch)
        bound = self.miss_probability / 2 / len(sample_sizes) * (1 - match_rate)
        posteriors = (
            _binomial_cdf(n + 1, match_rate)
            / _binomial_cdf(n + 1, _COLLISION_PROBABILITY)
            for n in sample_sizes
        )
        return [int(np.argmax(posterior >= bound)) for posterior in posteriors]

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Texts must not be blank."""
        words, offsets = split_words(pc.ascii_lower(texts))
        counts = np.maximum(np.diff(offsets) - self.shingle_words + 1, 1)
        rows, positions = expand_sizes(counts)
        starts = offsets[rows] + positions
        ends = np.minimum(starts + self.shingle_words, offsets[rows + 1])
        shingles = mix64(rabin_karp(hash_words(words)[0], starts, ends, HASH_BASES[0]))
        sorted_hashes = map(np.sort, np.split(shingles, sizes_to_offsets(counts)[1:-1]))
        return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's shingle count, signature and band keys. Texts must not be blank."""
        sets = self.hashed_sets(texts)
        sizes = np.array(list(map(len, sets)), np.int64)
        shingles = np.concatenate(sets)
        starts = sizes_to_offsets(sizes)[:-1]
        params = np.random.RandomState(self.seed).randint(
            2**32, size=(self.hashes, 2), dtype="u4"
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        min_hashes = np.empty((self.hashes, len(texts)), np.uint64)
        for row, (factor, mask) in enumerate(params):
            np.multiply(
                np.bitwise_xor(values, mask, out=permuted), factor | 1, out=permuted
            )
            min_hashes[row] = np.minimum.reduceat(permuted, starts)
        mixed = mix64(
            mix64(min_hashes.T | np.arange(self.hashes, dtype=np.uint64) << 32)
        )
        bands, width = self.banding()
        band_keys = mixed[:, : bands * width].reshape(-1, bands, width).sum(axis=2)
        return sizes, mixed.astype(np.uint8), band_keys.astype(np.int64)

    def survivors(
        self,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        min_matches: list[int],
    ) -> np.ndarray:
        """Return the indices of the signature row pairs that are not pruned in any batch."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for start, threshold in zip(range(0, self.hashes, self.batch), min_matches):
            batch = signatures[:, start : start + self.batch]
            matches += np.count_nonzero(
                batch[left[active]] == batch[right[active]], axis=1
            )
            active = active[matches >= threshold]
            matches = matches[matches >= threshold]
            if not len(active):
                break
        return active

    def hashes_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sets from :meth:`hashed_sets` meet the Jaccard threshold."""
        candidates = left.take(left.searchsorted(right), mode="clip")
        return self._reached(
            np.count_nonzero(candidates == right), len(left) + len(right)
        )

    def texts_similar(self, left: bytes, right: bytes) -> bool:
        """Return whether two texts meet the Jaccard threshold, comparing unhashed shingles."""
        left_set = self._shingles(left)
        right_set = self._shingles(right)
        return self._reached(len(left_set & right_set), len(left_set) + len(right_set))

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def _reached(self, intersection_size: int, total_size: int) -> bool:
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def _binomial_cdf(trials: int, p: float) -> np.ndarray:
    """Return the binomial CDF for 0 to ``trials`` successes with success probability ``p``."""
    successes = np.arange(trials + 1)
    log_comb = np.append(0, np.cumsum(np.log(successes[:0:-1] / successes[1:])))
    log_pmf = log_comb + successes * math.log(p) + successes[::-1] * math.log1p(-p)
    return np.cumsum(np.exp(log_pmf))
