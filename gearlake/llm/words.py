"""Split batches of text into words, and hash word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gearlake.llm.arrays import list_sizes, sizes_to_offsets, to_numpy

# Odd multipliers, one for each of a word's two independent hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        sizes_to_offsets(to_numpy(non_empty))[sizes_to_offsets(list_sizes(word_lists))],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape ``(2, len(words))``."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, to_numpy(encoded.dictionary)))
    return (
        np.frombuffer(digests, np.uint64)
        .reshape(-1, 2)
        .T.take(to_numpy(encoded.indices), axis=1)
    )


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """Compute the polynomial hash of each ``values[start:end]``, modulo 2**64.

    The rolling hash is computed as differences of prefix sums so that it can be vectorised.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so that each output bit depends on many input bits."""
    mixed = (values ^ (values >> 32)) * HASH_BASES[0]
    return mixed ^ (mixed >> 29)
