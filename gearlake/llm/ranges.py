"""Ranges of positions in a document, stored as sorted *edges*: ``[start, end, start, end, ...]``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_except,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
)

from gearlake.llm.arrays import run_start_mask, list_sizes, to_list_array, to_numpy
from gearlake.llm.rows import DOCUMENT_KEY

RANGE_SCHEMA = "doc long, variant long, start long, end long"
SPANS_SCHEMA = "array<struct<start:long,end:long>>"


def build_range_batch(
    doc: np.ndarray, variant: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch matching ``RANGE_SCHEMA``."""
    return pa.record_batch(
        {"doc": doc, "variant": variant, "start": starts, "end": ends}
    )


def symmetric_difference(left: Column, right: Column) -> Column:
    """Return the sorted values that occur in exactly one of the two arrays.

    Applied to the edges of a set and one of its subsets, this subtracts the subset.
    """
    return sort_array(concat(array_except(left, right), array_except(right, left)))


def union_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's ranges into ``edges``. Any two ranges must be equal or disjoint."""
    agg_exprs = [
        collect_list(col(side).cast("int")).alias(side) for side in ("start", "end")
    ]
    per_document = (
        ranges.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY).agg(*agg_exprs)
    )
    edges = symmetric_difference(col("start"), col("end"))
    return per_document.select(*DOCUMENT_KEY, edges.alias("edges"))


def flatten_edges(edges: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert per-document edges to positions in the concatenated documents, skipping nulls."""
    return to_numpy(edges.flatten()) + np.repeat(offsets[:-1], list_sizes(edges))


def in_ranges(positions: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that fall inside the ranges defined by ``edges``."""
    return np.searchsorted(edges, positions, side="right") % 2 == 1


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge overlapping or adjacent ranges, given in ascending order over concatenated documents.

    Returns each document's spans as ``SPANS_SCHEMA``, and a mask of positions outside all spans.
    """
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_start = run_start_mask(doc_idx)
    is_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    doc_idx = doc_idx[is_start]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    is_outside = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return (
        to_list_array(spans, np.searchsorted(doc_idx, np.arange(len(offsets)))),
        is_outside,
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the disjoint spans in a ``SPANS_SCHEMA`` column."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
