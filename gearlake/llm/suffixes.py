"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single corpus-wide index would need a cluster-wide shuffle per byte of match length. Instead, the
corpus is partitioned so that identical substrings always land in the same small index:

1. A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the minimum hash of
   its byte n-grams, so identical windows share an anchor. Consecutive windows with the same anchor
   form a *segment*. A segment whose anchor occurs only once has no duplicates and is not indexed.
2. Identical segments are deduplicated, as only the earliest can hold a window's first occurrence.
3. Each task computes the BWT of its segments, producing one shard per anchor bucket.
4. A bucket's shards are merged by interleave refinement. The longest common prefix (LCP) array
   identifies intervals of identical windows, and the earliest window in each interval is kept.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from gearlake.llm import arrays, bwt
from gearlake.llm.arrays import expand_sizes, flatten_bytes, sizes_to_offsets, to_numpy
from gearlake.llm.fingerprints import BATCH_BYTES, Fingerprints, find_duplicate_ranges
from gearlake.llm.ranges import (
    RANGE_SCHEMA,
    SPANS_SCHEMA,
    flatten_edges,
    in_ranges,
    merge_spans,
    build_range_batch,
    symmetric_difference,
    union_ranges,
)
from gearlake.llm.rows import (
    DOCUMENT_KEY,
    Corpus,
    annotate,
    build_keyed_corpus,
    text_or_empty,
)
from gearlake.llm.words import HASH_BASES, mix64
from gearlake.operators.joins import broadcast_if_small, lookup_join
from gearlake.operators.partitioning import rebalance_scan
from gearlake.session import materialize_summing, release, get_shuffle_partitions

# Target index size, chosen to fit in CPU cache, and the multiple of that size a single anchor may
# contribute. Merging uses about 100 bytes of memory per indexed byte.
INDEX_BYTES, _CROWD_FACTOR = 2**17, 8

_INDEXES_PER_TASK = 512

_ANCHOR_BYTES = 32
_SEGMENT_WINDOWS = 72
_HASHED_AT_ONCE = 2**15


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Matches may overlap, never span documents, and are computed on the original input. The result is
    exact: hashes only decide which substrings are compared. Adds or replaces these columns:

    * ``removed``: the maximal ``[start, end)`` ranges of removed bytes.
    * ``kept_bytes``: the remaining bytes. A removal may split a multi-byte character.

    Null text is treated as empty, and long texts are never truncated. Rows with the same id and
    text count as one document and get the same result. Other rows that share an id are ordered by
    text hash, and a null id is treated as a very large id. Returns one row per input row.
    """

    @arrow_udf(f"removed {SPANS_SCHEMA}, kept_bytes binary")
    def remove_spans(text: pa.Array, edges: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(text)
        removed, keep_mask = _edges_to_spans(edges, offsets, min_length)
        sizes = [np.count_nonzero(part) for part in np.split(keep_mask, offsets[1:-1])]
        kept_bytes = arrays.to_binary_array(data[keep_mask], sizes_to_offsets(sizes))
        return pa.StructArray.from_arrays(
            [removed, kept_bytes], ["removed", "kept_bytes"]
        )

    def build_columns(duplicates: Column) -> dict[str, Column]:
        result = remove_spans(
            when(duplicates.isNotNull(), col("text")), duplicates.edges
        )
        unchanged = when(duplicates.isNull(), text_or_empty().cast("binary"))
        return {
            "removed": result.removed,
            "kept_bytes": unchanged.otherwise(result.kept_bytes),
        }

    corpus = build_keyed_corpus(docs)
    return annotate(
        docs,
        corpus.key,
        _find_duplicate_windows(corpus, min_length, index_bytes),
        build_columns,
    )


def without_repeated_bytes(
    docs: DataFrame, min_length: int = 100, drop_emptied: bool = False
) -> DataFrame:
    """Return the input rows with ``text`` deduplicated as in :func:`remove_repeated_bytes`.

    Partially removed characters are dropped entirely, so the text remains valid UTF-8. Null text
    stays null. With ``drop_emptied``, rows whose text is completely removed are also dropped.
    """

    @arrow_udf("string")
    def remove_spans(text: pa.Array, edges: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(text)
        # 0xFF is never valid in UTF-8, so decoding drops it along with any partial characters.
        masked = np.where(_edges_to_spans(edges, offsets, min_length)[1], data, 0xFF)
        parts = np.split(masked, offsets[1:-1])
        return pa.array(
            [part.tobytes().decode(errors="ignore") for part in parts], pa.string()
        )

    def build_columns(duplicates: Column) -> dict[str, Column]:
        deduped = remove_spans(
            when(duplicates.isNotNull(), col("text")), duplicates.edges
        )
        texts = array(when(duplicates.isNull(), col("text")).otherwise(deduped))
        if drop_emptied:
            texts = F.filter(texts, lambda text: duplicates.isNull() | (text != ""))
        # explode evaluates the UDF once; filtering rows on its result would evaluate it again.
        return {"text": explode(texts)}

    corpus = build_keyed_corpus(docs)
    return annotate(
        docs,
        corpus.key,
        _find_duplicate_windows(corpus, min_length, INDEX_BYTES),
        build_columns,
    )


def _edges_to_spans(
    edges: pa.Array, offsets: np.ndarray, length: int
) -> tuple[pa.Array, np.ndarray]:
    starts, ends = flatten_edges(edges, offsets).reshape(-1, 2).T
    return merge_spans(starts, ends + length - 1, offsets)


def _find_duplicate_windows(corpus: Corpus, length: int, index_bytes: int) -> DataFrame:
    """Return ``(doc, variant, edges)`` with the start offsets of windows that also occur earlier."""
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = rebalance_scan(corpus.texts)
    num_tasks = get_shuffle_partitions(corpus.texts.sparkSession)
    estimated_segments = (
        2 * corpus.size / min(length - _anchor_length(length) + 2, _SEGMENT_WINDOWS)
    )
    candidates = broadcast_if_small(
        find_duplicate_ranges(
            texts,
            partial(_fingerprint_anchors, length=length),
            estimated_segments,
            later_only=False,
        )
    )

    candidate_segments = texts.join(candidates, DOCUMENT_KEY).mapInArrow(
        partial(_extract_segments, length=length),
        "anchor long, bytes binary, doc long, variant long, start long",
    )
    distinct_segments, total_bytes = materialize_summing(
        _deduplicate_segments(candidate_segments), F.length("bytes")
    )
    segments, extra_bytes = _split_skewed_anchors(
        distinct_segments, length, _CROWD_FACTOR * index_bytes
    )
    num_buckets = max(num_tasks, math.ceil((total_bytes + extra_bytes) / index_bytes))
    shards = (
        segments.withColumn("bucket", pmod(xxhash64("anchor"), lit(num_buckets)))
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_build_bwt_shards, length=length, index_bytes=index_bytes),
            "bucket long, transform binary, head array<int>, windows array<int>,"
            " doc array<long>, variant array<long>, start array<long>",
        )
    )
    num_tasks = max(num_tasks, math.ceil(num_buckets / _INDEXES_PER_TASK))
    by_bucket = shards.repartition(num_tasks, "bucket").groupBy("bucket")
    first_windows = union_ranges(
        by_bucket.applyInArrow(
            lambda table: _find_first_windows(table, length), RANGE_SCHEMA
        )
    )

    duplicate_edges = coalesce(
        symmetric_difference(col("edges"), col("firsts")), "edges"
    )
    joined = candidates.join(
        first_windows.withColumnRenamed("edges", "firsts"), DOCUMENT_KEY, "left"
    )
    duplicates = broadcast_if_small(
        joined.select(*DOCUMENT_KEY, duplicate_edges.alias("edges")).filter(
            size("edges") > 0
        )
    )
    release(distinct_segments)
    return duplicates


def _anchor_length(length: int) -> int:
    return min(_ANCHOR_BYTES, (length + 1) // 2)


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether the window starts with it, using prefix doubling."""
    hashes = data.astype(np.uint64)
    span = 1
    anchor_length = _anchor_length(length)
    while span < anchor_length:
        step = min(span, anchor_length - span)
        hashes = hashes[:-step] * pow(HASH_BASES[1], span, 2**64) + hashes[step:]
        span = span + step
    min_hashes = hashes = mix64(hashes)
    span = 1
    ngrams_per_window = length - anchor_length + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes, min_hashes == hashes[: len(min_hashes)]


def _build_segments(texts: pa.Array, length: int) -> tuple[Fingerprints, np.ndarray]:
    """Group each text's windows into segments, and flag segments in which the anchor repeats."""
    data, offsets = flatten_bytes(texts)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    repeats = [np.empty(0, np.int64)]
    for pos in range(0, len(data) - length + 1, _HASHED_AT_ONCE):
        # Consecutive chunks overlap by one window.
        chunk_anchors, starts_with_anchor = _compute_anchors(
            data[pos : pos + _HASHED_AT_ONCE + length], length
        )
        is_run_start = arrays.run_start_mask(chunk_anchors)
        chunk_run_starts = np.flatnonzero(is_run_start)[1 if pos else 0 :]
        run_starts.append(pos + chunk_run_starts)
        anchors.append(chunk_anchors[chunk_run_starts])
        repeats.append(
            pos + np.flatnonzero(starts_with_anchor[:-1] & ~is_run_start[1:])
        )
    run_starts, anchors, repeats = map(np.concatenate, (run_starts, anchors, repeats))

    bounds = np.sort(np.concatenate([run_starts, offsets]))
    rows = np.searchsorted(offsets[:-1], bounds[:-1], side="right") - 1
    window_counts = np.maximum(
        np.minimum(bounds[1:], offsets[rows + 1] - length + 1) - bounds[:-1], 0
    )
    run_ids, part_indices = expand_sizes(-(-window_counts // _SEGMENT_WINDOWS))
    starts = bounds[run_ids] + part_indices * _SEGMENT_WINDOWS
    rows = rows[run_ids]
    widths = np.minimum(
        window_counts[run_ids] - part_indices * _SEGMENT_WINDOWS, _SEGMENT_WINDOWS
    )
    anchors = anchors[np.searchsorted(run_starts, starts, side="right") - 1]
    has_repeated_anchor = np.searchsorted(repeats, starts) < np.searchsorted(
        repeats, starts + widths
    )
    return (
        Fingerprints(rows, starts - offsets[rows], widths, anchors, mix64(anchors)),
        has_repeated_anchor,
    )


def _fingerprint_anchors(texts: pa.Array, length: int) -> Fingerprints:
    """Emit each segment's fingerprint, twice if its anchor repeats, since it may match itself."""
    fingerprints, has_repeated_anchor = _build_segments(texts, length)
    return Fingerprints(
        *(np.repeat(column, 1 + has_repeated_anchor) for column in fingerprints)
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        segments, _ = _build_segments(batch["text"], length)
        is_candidate = in_ranges(
            offsets[segments.rows] + segments.starts,
            flatten_edges(batch["edges"], offsets),
        )
        rows, starts, widths, anchors, _ = (column[is_candidate] for column in segments)
        flat_starts, raw = offsets[rows] + starts, data.tobytes()
        bounds = zip(flat_starts.tolist(), (flat_starts + widths + length - 1).tolist())
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "bytes": pa.array(
                    [raw[start:end] for start, end in bounds], pa.binary()
                ),
                "doc": batch["doc"].take(rows),
                "variant": batch["variant"].take(rows),
                "start": starts,
            }
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(struct(*DOCUMENT_KEY, "start")).alias("place")
    return (
        segments.groupBy("anchor", "bytes")
        .agg(earliest)
        .select("anchor", "bytes", "place.*")
    )


def _split_skewed_anchors(
    segments: DataFrame, length: int, max_bytes: int
) -> tuple[DataFrame, int]:
    """Split skewed anchors that overflow an index, such as boilerplate used in many contexts.

    Each of their windows becomes its own segment, anchored by the hash of the full window. Also
    returns an upper bound on the number of bytes this adds.
    """
    num_windows = F.length("bytes") - length + 1
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(F.length("bytes")).alias("load"), F.sum(num_windows).alias("windows")
    )
    skewed_anchors = anchor_sizes.filter(col("load") > max_bytes)
    skewed_anchors, extra_bytes = materialize_summing(
        skewed_anchors, col("windows") * length
    )
    if not extra_bytes:
        return segments, 0
    skewed_anchors = broadcast_if_small(skewed_anchors.select("anchor"))
    window = substring("bytes", col("step") + 1, length)
    window_segments = (
        lookup_join(segments, skewed_anchors, ["anchor"], "left_semi")
        .withColumn("step", explode(sequence(lit(0), num_windows - 1)))
        .withColumns(
            {"anchor": xxhash64(window), "bytes": window, "start": expr("start + step")}
        )
    )
    unskewed_segments = lookup_join(segments, skewed_anchors, ["anchor"], "left_anti")
    return (
        unskewed_segments.unionByName(_deduplicate_segments(window_segments)),
        extra_bytes,
    )


def _build_bwt_shards(
    batches: Iterable[pa.RecordBatch], length: int, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build a BWT shard per run of segments in the same bucket. Shards store no text or suffixes."""
    for batch in arrays.split_batches(batches, "bytes", index_bytes):
        data, offsets = flatten_bytes(batch["bytes"])
        bucket_offsets = arrays.run_offsets(to_numpy(batch["bucket"]))
        shard_ids, _ = expand_sizes(np.diff(bucket_offsets))
        last_column, heads = bwt.transform(data, offsets, shard_ids)
        shard_offsets = offsets[bucket_offsets] + bucket_offsets
        segment_columns = {
            "head": (heads - shard_offsets[shard_ids]).astype(np.int32),
            "windows": (np.diff(offsets) - length + 1).astype(np.int32),
        } | {name: batch[name] for name in (*DOCUMENT_KEY, "start")}
        yield pa.record_batch(
            {
                "bucket": batch["bucket"].take(bucket_offsets[:-1]),
                "transform": arrays.to_binary_array(last_column, shard_offsets),
            }
            | {
                name: arrays.to_list_array(values, bucket_offsets)
                for name, values in segment_columns.items()
            }
        )


def _find_first_windows(table: pa.Table, length: int) -> pa.Table:
    """Merge a bucket's shards and return the first occurrence of each distinct window."""
    [shards] = table.combine_chunks().to_batches()
    last_column, shard_offsets = flatten_bytes(shards["transform"])
    column_names = ("head", "windows", "start", "variant", "doc")
    segments = np.stack([to_numpy(shards[name].flatten()) for name in column_names])
    segments[0] += np.repeat(shard_offsets[:-1], arrays.list_sizes(shards["head"]))
    heads, window_counts, starts, variant, doc = segments[:, np.lexsort(segments[2:])]

    sharded_bwt = bwt.ShardedBWT(last_column, np.diff(shard_offsets), heads)
    interleave, lcp = sharded_bwt.merge(length)
    intervals = np.empty_like(interleave)
    intervals[interleave] = np.cumsum(lcp < length)

    # Windows are in corpus order, so the lowest window id in an interval is the first occurrence.
    window_intervals = intervals[sharded_bwt.rows_from(heads, window_counts)]
    window_ids = np.arange(len(window_intervals))
    earliest = np.full(len(intervals) + 1, len(window_intervals))
    np.minimum.at(earliest, window_intervals, window_ids)
    first_windows = np.flatnonzero(earliest[window_intervals] == window_ids)
    segment_ids, positions = (
        column[first_windows] for column in expand_sizes(window_counts)
    )
    runs = arrays.run_offsets(segment_ids, positions - np.arange(len(positions)))
    segment_ids, range_starts = (
        segment_ids[runs[:-1]],
        (starts[segment_ids] + positions)[runs[:-1]],
    )
    return pa.table(
        build_range_batch(
            doc[segment_ids],
            variant[segment_ids],
            range_starts,
            range_starts + np.diff(runs),
        )
    )
