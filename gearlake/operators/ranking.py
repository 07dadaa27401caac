"""Ranking and median operators that never shuffle an entire group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    log2,
    row_number,
    signum,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from gearlake.operators.joins import null_safe_join
from gearlake.session import materialize

# Bins per power of two, and an offset that keeps bin indices positive for the smallest floats.
_BINS_PER_OCTAVE, _BIN_OFFSET = 64, 10_000


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so skewed groups are reduced map-side.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def weighted_mode(
    df: DataFrame, group_by: Sequence[str], column: str, weight: str
) -> DataFrame:
    """Return each group's mode of ``column`` by total ``weight``; ties go to the lowest value."""
    totals = df.groupBy(*group_by, column).agg((-F.sum(weight)).alias("_rarity"))
    return totals.groupBy(*group_by).agg(
        F.min(struct("_rarity", column))[column].alias(column)
    )


def global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as ``rank``, using a parallel sort and partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        sorted_df.groupBy("_range").count().select("_range", offset.alias("_offset"))
    )
    local_rank = row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    ranked = sorted_df.join(offsets, "_range").withColumn(
        "rank", local_rank + col("_offset")
    )
    return ranked.drop("_range", "_offset")


def _bin(column: str) -> Column:
    """Return a log-scale bin index, non-decreasing in ``column``. Each bin is about 1% wide."""
    magnitude = floor(_BINS_PER_OCTAVE * log2(F.abs(column))) + _BIN_OFFSET
    return zeroifnull(signum(column).cast("int") * magnitude)


def compute_median_bounds(
    df: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact ``lower`` and ``upper`` median of each group's finite 32-bit floats.

    Value counts are grouped into bins of equal relative width. Bin totals locate the median, and
    only its bin is sorted. A float allows at most about 35,000 bins of about 180,000 distinct
    values each, so both windows are bounded regardless of group size.
    """
    counts = df.dropna(subset=[column]).groupBy(*group_by, column).count()
    counts = counts.withColumn("_bin", _bin(column))

    group_window = Window.partitionBy(*group_by)
    total = F.sum("_size").over(group_window)
    offset = F.sum("_size").over(group_window.orderBy("_bin")) - col("_size")
    median_ranks = {
        "_low": ceil(total / 2) - offset,
        "_up": floor(total / 2) + 1 - offset,
    }
    median_bins = (
        counts.groupBy(*group_by, "_bin")
        .agg(F.sum("count").alias("_size"))
        .withColumns(median_ranks)
        .filter("_low <= _size AND _up >= 1")
    )

    def get_value_at(rank_col: str) -> Column:
        return F.min(when(col("_upto") >= col(rank_col), col(column)))

    bin_window = Window.partitionBy(*group_by, "_bin").orderBy(column)
    return (
        null_safe_join(counts, median_bins, [*group_by, "_bin"])
        .withColumn("_upto", F.sum("count").over(bin_window))
        .groupBy(*group_by)
        .agg(get_value_at("_low").alias("lower"), get_value_at("_up").alias("upper"))
    )
