"""Deduplicate passages across documents using Rabin-Karp hashes of word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from gearlake.llm.arrays import (
    expand_sizes,
    list_sizes,
    to_list_array,
    sizes_to_offsets,
    iter_chunk_slices,
)
from gearlake.llm.fingerprints import (
    BATCH_BYTES,
    BucketConfig,
    Fingerprints,
    find_duplicate_ranges,
)
from gearlake.llm.ranges import SPANS_SCHEMA, flatten_edges, in_ranges, merge_spans
from gearlake.llm.rows import annotate, build_keyed_corpus, text_or_empty
from gearlake.llm.words import HASH_BASES, rabin_karp, mix64, split_words, hash_words
from gearlake.operators.joins import broadcast_if_small
from gearlake.operators.partitioning import rebalance_scan

# Estimate used only to size the buckets. Single-byte words would yield three times as many entries.
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, buckets: BucketConfig = BucketConfig()
) -> DataFrame:
    """Remove each run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Every window of every text is hashed, and the hashes are counted across the corpus. Each window
    has two independent hashes: one selects its bucket and the other is compared within the bucket.
    Its collision probability is therefore about ``buckets.entries / 2**64`` at any corpus size.

    Adds or replaces these columns:

    * ``n_words``: the number of words, split on ASCII whitespace and compared verbatim.
    * ``removed``: the maximal ``[start, end)`` word intervals covered by repeated windows.
    * ``kept_text``: the remaining words, joined by single spaces.

    Windows are matched on the original input, and repeats confined to one document are kept. Null
    text is treated as empty, and texts are never truncated. Rows that share an id are not
    deduplicated against each other, and a null id is treated as a very large id. Returns one output
    row per input row.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus = build_keyed_corpus(docs)
    duplicate_ranges = find_duplicate_ranges(
        rebalance_scan(corpus.texts),
        lambda batch: _fingerprint_windows(*split_words(batch), window),
        expected_entries=corpus.size / _BYTES_PER_WORD,
        later_only=True,
        buckets=buckets,
    )

    @arrow_udf(f"n_words long, removed {SPANS_SCHEMA}, kept_text string")
    def remove_passages(text: pa.Array, edges: pa.Array) -> pa.Array:
        process_chunk = partial(_remove_windows, window=window)
        return pa.concat_arrays(
            [
                process_chunk(text[s], edges[s])
                for s in iter_chunk_slices(text, BATCH_BYTES)
            ]
        )

    def build_columns(match: Column) -> dict[str, Column]:
        result = remove_passages(text_or_empty(), match.edges)
        return {name: result[name] for name in remove_passages.returnType.names}

    return annotate(
        docs, corpus.key, broadcast_if_small(duplicate_ranges), build_columns
    )


def _fingerprint_windows(
    words: pa.Array, offsets: np.ndarray, window: int
) -> Fingerprints:
    rows, positions = expand_sizes(np.maximum(np.diff(offsets) - window + 1, 0))
    starts = offsets[rows] + positions
    match_hashes, bucket_hashes = (
        rabin_karp(hashes, starts, starts + window, base)
        for hashes, base in zip(hash_words(words), HASH_BASES)
    )
    return Fingerprints(rows, positions, 1, match_hashes, mix64(bucket_hashes))


def _find_repeated_starts(
    words: pa.Array, offsets: np.ndarray, edges: pa.Array, window: int
) -> np.ndarray:
    """Return start positions of the windows in ``edges`` and their copies in the same document."""
    sizes = np.diff(offsets)
    has_duplicates = list_sizes(edges) > 0
    affected_words = words.filter(np.repeat(has_duplicates, sizes))
    windows = _fingerprint_windows(
        affected_words, sizes_to_offsets(sizes * has_duplicates), window
    )
    starts = offsets[windows.rows] + windows.starts
    per_doc_keys = windows.fingerprints + windows.rows.view(np.uint64)
    return starts[
        np.isin(
            per_doc_keys, per_doc_keys[in_ranges(starts, flatten_edges(edges, offsets))]
        )
    ]


def _remove_windows(texts: pa.Array, edges: pa.Array, window: int) -> pa.Array:
    words, offsets = split_words(texts.cast(pa.string()))
    starts = _find_repeated_starts(words, offsets, edges, window)
    removed, keep_mask = merge_spans(starts, starts + window, offsets)
    kept_text = pc.binary_join(
        to_list_array(words.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets]),
        " ",
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), removed, kept_text], ["n_words", "removed", "kept_text"]
    )
