"""Find the ranges of a corpus whose fingerprint occurs more than once.

There is a fingerprint for every few bytes of text, so shuffling one row per fingerprint would move
several times the corpus size. They are shuffled in packed blocks, at about eleven bytes per entry:

* Each task resolves duplicates locally and emits each fingerprint once, so even a passage shared
  by a third of all documents causes no bucket skew. Fully duplicated rows, including the id, are
  processed once per task.
* Bucket and task counts scale with the corpus, which bounds each task's memory and input size.
* No task writes to more than ``fan_out`` buckets. A corpus that needs more is partitioned in
  several passes, as in a radix sort, so that blocks stay full.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gearlake.llm.arrays import run_start_mask, run_offsets, split_batches, to_numpy
from gearlake.llm.ranges import RANGE_SCHEMA, build_range_batch, union_ranges
from gearlake.llm.rows import DOCUMENT_KEY
from gearlake.llm.words import mix64
from gearlake.session import get_shuffle_partitions

BATCH_BYTES = 2**21

_BLOCK_SCHEMA = "bucket long, fingerprints binary, labels binary"

# Row indices of the entry matrix. _PLACE packs a range's start (low 32 bits) and width (high 32).
_FINGERPRINT, _DOC, _VARIANT, _PLACE, _ROUTE = range(5)

# Sentinel fingerprint for an entry that is already known to be a duplicate.
_RESOLVED_SENTINEL = 0


class Fingerprints(NamedTuple):
    """Fingerprints of the ranges ``[start, start + width)`` in the given rows of a batch.

    Identical content has the same fingerprint and route. The route is the bucketing key; if it is
    an independent hash, fingerprints can only collide within a bucket, regardless of corpus size.
    """

    rows: np.ndarray
    starts: np.ndarray
    widths: np.ndarray | int
    fingerprints: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class BucketConfig:
    """Settings for partitioning fingerprints across tasks. They do not affect the result."""

    entries: int = 600_000
    fan_out: int = 4096
    per_task: int = 16


def find_duplicate_ranges(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.Array], Fingerprints],
    expected_entries: float,
    later_only: bool,
    buckets: BucketConfig = BucketConfig(),
) -> DataFrame:
    """Return ``(doc, variant, edges)`` for ranges of keyed ``texts`` with a duplicate fingerprint.

    With ``later_only``, a range counts only if its fingerprint also occurs in a smaller ``doc``.
    If a document has several ranges with that fingerprint, at least the first is reported.
    """
    min_buckets = math.ceil(expected_entries / buckets.entries)
    num_tasks = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(min_buckets / buckets.per_task),
    )
    num_buckets = max(num_tasks, min_buckets, 2)
    num_passes = math.ceil(math.log(num_buckets, buckets.fan_out))
    fan = math.ceil(num_buckets ** (1 / num_passes))
    partition = partial(_partition_entries, fan=fan, later_only=later_only)

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            _deduplicate_documents(batches), "text", BATCH_BYTES
        ):
            yield from partition(
                0, _build_entries(batch, fingerprint_fn(batch["text"]), fan**num_passes)
            )

    def split_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, entries in _merge_bucket_blocks(batches, buckets.entries):
            yield from partition(bucket, entries)

    def emit_duplicate_ranges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, entries in _merge_bucket_blocks(batches, math.inf):
            duplicates = entries[:, _classify_entries(entries, later_only)[0]]
            _, doc, variant, packed_ranges, _ = duplicates[
                :, np.argsort(duplicates[_DOC], kind="stable")
            ]
            starts = packed_ranges & 0xFFFFFFFF
            yield build_range_batch(
                doc, variant, starts, starts + (packed_ranges >> 32)
            )

    def shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
        # Assign buckets round-robin, since hash partitioning so few keys causes heavy skew.
        partition_id = (col("bucket") % num_tasks).cast("int")
        return blocks.repartitionById(num_tasks, partition_id).sortWithinPartitions(
            "bucket"
        )

    blocks = texts.mapInArrow(build_blocks, _BLOCK_SCHEMA)
    for _ in range(num_passes - 1):
        blocks = shuffle_by_bucket(blocks).mapInArrow(split_buckets, _BLOCK_SCHEMA)
    return union_ranges(
        shuffle_by_bucket(blocks).mapInArrow(emit_duplicate_ranges, RANGE_SCHEMA)
    )


def _deduplicate_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep one row per document within a task, since a document's ranges are merged downstream."""
    seen = set()
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY))
        if new_rows := {key: row for row, key in enumerate(keys) if key not in seen}:
            seen.update(new_rows)
            yield (
                batch
                if len(new_rows) == len(batch)
                else batch.take(list(new_rows.values()))
            )


def _build_entries(
    batch: pa.RecordBatch, fingerprints: Fingerprints, num_routes: int
) -> np.ndarray:
    return np.stack(
        [
            np.maximum(fingerprints.fingerprints, _RESOLVED_SENTINEL + 1).view(
                np.int64
            ),
            to_numpy(batch["doc"])[fingerprints.rows],
            to_numpy(batch["variant"])[fingerprints.rows],
            fingerprints.starts | fingerprints.widths << 32,
            (fingerprints.routes % num_routes).view(np.int64),
        ]
    )


def _classify_entries(
    entries: np.ndarray, later_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of locally known duplicates and of entries that still need a global check."""
    is_duplicate = entries[_FINGERPRINT] == _RESOLVED_SENTINEL
    needs_global_check = ~is_duplicate
    order = np.argsort(entries[_FINGERPRINT])
    is_run_start = run_start_mask(entries[_FINGERPRINT, order])
    shared_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    shared_idx = shared_idx[needs_global_check[shared_idx]]
    shared_idx = shared_idx[np.lexsort(entries[:_ROUTE, shared_idx][::-1])]
    fingerprint, doc, variant = entries[:_PLACE, shared_idx]
    is_run_start = run_start_mask(fingerprint)
    is_later_doc = doc > doc[is_run_start][np.cumsum(is_run_start) - 1]
    is_duplicate[shared_idx] = is_later_doc if later_only else True
    needs_global_check[shared_idx] = ~is_later_doc & run_start_mask(
        fingerprint, variant
    )
    return is_duplicate, needs_global_check


def _partition_entries(
    bucket: int, entries: np.ndarray, fan: int, later_only: bool
) -> Iterator[pa.RecordBatch]:
    """Partition a bucket's entries by their next route digit, and known duplicates by document."""
    is_duplicate, needs_global_check = _classify_entries(entries, later_only)
    resolved = entries[:, is_duplicate]
    resolved[_FINGERPRINT] = _RESOLVED_SENTINEL
    doc_hashes = mix64((resolved[_DOC] ^ resolved[_VARIANT]).view(np.uint64))
    resolved[_ROUTE] = mix64(doc_hashes + bucket) % fan
    entries = np.concatenate(
        [entries.compress(needs_global_check, axis=1), resolved], axis=1
    )
    entries[_ROUTE], digits = np.divmod(entries[_ROUTE], fan)
    order = np.argsort(digits.astype(np.min_scalar_type(fan)), kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        {"bucket": bucket * fan + digits[order[start]] + 1}
        | _pack(entries.take(order[start:end], axis=1), compressor)
        for start, end in pairwise(run_offsets(digits[order]))
    ]
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks)


def _pack(
    entries: np.ndarray, compressor: zstandard.ZstdCompressor
) -> dict[str, bytes]:
    """Serialize entries. Adjacent labels are similar, so XOR deltas are compressed by byte plane."""
    deltas = entries[_DOC:].copy()
    deltas[:, 1:] ^= entries[_DOC:, :-1]
    byte_planes = deltas.view(np.uint8).reshape(len(deltas), -1, 8).transpose(0, 2, 1)
    return {
        "fingerprints": entries[_FINGERPRINT].tobytes(),
        "labels": compressor.compress(byte_planes.tobytes()),
    }


def _unpack(fingerprint_bytes: bytes, label_bytes: bytes) -> np.ndarray:
    fingerprints = np.frombuffer(fingerprint_bytes, np.int64)
    byte_planes = np.frombuffer(zstandard.decompress(label_bytes), np.uint8).reshape(
        -1, 8, len(fingerprints)
    )
    deltas = np.stack(byte_planes.swapaxes(0, 1), axis=2).view(np.int64)[:, :, 0]
    return np.vstack([fingerprints, np.bitwise_xor.accumulate(deltas, axis=1)])


def _merge_bucket_blocks(
    batches: Iterable[pa.RecordBatch], max_entries: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Merge blocks sorted by bucket into per-bucket chunks of up to roughly ``max_entries``."""
    current_bucket, buffer, num_entries = None, [], 0

    def flush_buffer() -> np.ndarray:
        entries = np.concatenate(buffer, axis=1)
        buffer.clear()
        return entries

    for batch in batches:
        for bucket, fingerprints, labels in zip(*batch.columns):
            if buffer and (
                bucket.as_py() != current_bucket or num_entries >= max_entries
            ):
                yield current_bucket, flush_buffer()
                num_entries = 0
            buffer.append(_unpack(fingerprints.as_py(), labels.as_py()))
            current_bucket = bucket.as_py()
            num_entries = num_entries + buffer[-1].shape[1]
    if buffer:
        yield current_bucket, flush_buffer()
