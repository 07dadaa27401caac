"""Pack document pieces into training sequences using a plan of length patterns.

The planner receives only the length histogram and returns only patterns, both bounded by the
capacity. Spark expands the patterns into slots and assigns the n-th piece of each length to the
n-th slot of that length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gearlake.llm.patterns import plan_patterns
from gearlake.llm.rows import annotate, unused_column_prefix
from gearlake.session import materialize, get_shuffle_partitions

# Lengths are planned exactly up to this capacity; above it, they are binned by a power-of-two step.
MAX_SIZES = 2048

# Target group size for ranking pieces of one length and for expanding pattern repeats.
_GROUP_ROWS = 4096


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack pieces into as few sequences of ``capacity`` tokens as the planner can achieve.

    Adds or replaces ``sequence_id`` and ``offset``; pieces are contiguous from offset 0 in each
    sequence. Every row is assigned exactly once, including duplicates, and other columns pass
    through. Slot assignment among pieces of equal length depends on the input partitioning. Raises
    ``ValueError`` if any ``length`` is null or not between 1 and ``capacity``.
    """
    step = 2 ** ((capacity - 1) // MAX_SIZES).bit_length()
    row_id_col = unused_column_prefix(pieces)
    indexed_pieces = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    length = col("length")
    size = least(ceil(length / step), lit(capacity // step)).cast("int")
    piece_sizes = indexed_pieces.select(
        col(row_id_col).alias("row"),
        length,
        when(length.between(1, capacity), size).alias("size"),
    )
    counts = dict(piece_sizes.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    histogram = np.array([counts.get(size, 0) for size in range(capacity // step + 1)])

    offset = (
        F.sum(length).over(Window.partitionBy("sequence_id").orderBy("slot")) - length
    )
    assignments = (
        _rank_within_size(piece_sizes, histogram)
        .join(
            _build_slots(pieces.sparkSession, plan_patterns(histogram)),
            ["size", "rank"],
        )
        .select("row", "sequence_id", offset.alias("offset"))
    )
    return annotate(
        indexed_pieces,
        {"row": col(row_id_col)},
        assignments,
        lambda assignment: {
            "sequence_id": assignment.sequence_id,
            "offset": assignment.offset,
        },
    ).drop(row_id_col)


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)``: each sequence's tokens and piece offsets.

    Trainers need the offsets to mask attention across document boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(col("parts.ids"), lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _rank_within_size(piece_sizes: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each size from 0, salting frequent sizes to avoid window skew."""
    num_groups = (
        np.minimum(histogram // _GROUP_ROWS, np.sqrt(histogram).astype(np.int64)) + 1
    )
    salted = piece_sizes.withColumn(
        "group", pmod(xxhash64("row"), lit(num_groups)[col("size")])
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("group")
    ) - col("count")
    group_offsets = (
        salted.groupBy("size", "group")
        .count()
        .select("size", "group", preceding_count.alias("first"))
    )
    rank_in_group = row_number().over(
        Window.partitionBy("size", "group").orderBy("row")
    )
    return salted.join(group_offsets, ["size", "group"]).withColumn(
        "rank", col("first") + rank_in_group - 1
    )


def _build_slots(spark: SparkSession, plan: Counter[tuple[int, ...]]) -> DataFrame:
    """Return ``(sequence_id, slot, size, rank)``, with consecutive ranks from 0 for each size."""
    slot_counts, first_ranks = Counter(), []
    for pattern, repeats in plan.items():
        first_ranks.append([])
        for size in pattern:
            first_ranks[-1].append(slot_counts[size])
            slot_counts[size] += repeats
    repeats = np.array(list(plan.values()), np.int64)
    patterns = pa.table(
        {
            "sizes": pa.array(list(plan), pa.list_(pa.int32())),
            "first_ranks": pa.array(first_ranks, pa.list_(pa.int64())),
            "first_sequence": np.cumsum(repeats) - repeats,
            "repeats": repeats,
        }
    )
    return (
        spark.createDataFrame(patterns)
        .selectExpr("*", f"explode(sequence(0, repeats - 1, {_GROUP_ROWS})) AS part")
        .repartition(get_shuffle_partitions(spark), "first_sequence", "part")
        .selectExpr(
            "*",
            f"explode(sequence(part, least(part + {_GROUP_ROWS}, repeats) - 1)) AS n",
        )
        .selectExpr("*", "posexplode(sizes) AS (slot, size)")
        .selectExpr(
            "first_sequence + n sequence_id",
            "slot",
            "size",
            "first_ranks[slot] + n rank",
        )
    )
