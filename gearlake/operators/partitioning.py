"""Partitioning helpers that balance expensive work or co-locate similar rows to shrink shuffles."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from gearlake.operators.salting import BUCKETS, CELL_ROWS
from gearlake.session import get_shuffle_partitions

CLUSTER_COLUMN = "_cluster"

# Approximate cap on values (rows x columns) per task, so that sorts and aggregations fit in memory.
VALUES_PER_TASK = 8_000_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ShuffleStats:
    """An upper bound on a shuffle's row count, and the skewed buckets too large for one task."""

    size: int
    crowded: list[int]


def rebalance_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan evenly, unless it already has more partitions than there are cores.

    Useful when a row costs far more to process than to shuffle, such as a file to be parsed. Large
    inputs are not shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores)
        if scan.rdd.getNumPartitions() <= num_cores
        else scan
    )


def hash_bucket(*cluster_by: Column | str) -> Column:
    """Return the hash bucket that :func:`transform_clustered` uses to count rows by these keys."""
    return pmod(F.hash(*cluster_by), lit(BUCKETS))


def _estimate_num_partitions(rows: DataFrame, size: int) -> int:
    parallelism = min(
        get_shuffle_partitions(rows.sparkSession), math.ceil(size / CELL_ROWS)
    )
    return max(
        1,
        parallelism,
        math.ceil(size * len({*rows.columns, CLUSTER_COLUMN}) / VALUES_PER_TASK),
    )


def find_skewed_buckets(rows: DataFrame, size: int, sizes: Counter) -> list[int]:
    """Return the buckets that would overload a task in a shuffle of ``size`` rows.

    ``rows`` supplies the schema. Bucket ``sizes`` may be upper bounds, so their sum can exceed
    ``size``.
    """
    threshold = max(
        CELL_ROWS,
        size / _estimate_num_partitions(rows, size) / 2,
        (sizes.total() + size) / BUCKETS,
    )
    return [bucket for bucket, count in sizes.items() if count > threshold]


def transform_clustered(
    rows: DataFrame,
    cluster_by: Sequence[Column | str],
    transform: Transform,
    skew_transform: Transform | None = None,
    weight: Column | int = 1,
    census: ShuffleStats | None = None,
) -> DataFrame:
    """Apply ``transform`` after one shuffle that co-locates rows with equal ``cluster_by`` values.

    Co-located similar rows compress far better than rows partitioned by their full key. The rows
    gain a ``CLUSTER_COLUMN``, and any grouping or window that includes it needs no further shuffle.

    Clusters too large for one task are not shuffled here. They are passed to ``skew_transform``
    (default: ``transform``), which must distribute them itself. ``weight`` is the number of rows
    that each input row expands to.

    Detecting skewed clusters takes an extra scan unless ``census`` supplies precomputed statistics.
    """
    rows = rows.withColumn(CLUSTER_COLUMN, F.hash(*cluster_by))
    bucket = pmod(CLUSTER_COLUMN, lit(BUCKETS))
    if census is None:
        sizes = Counter(dict(rows.groupBy(bucket).agg(F.sum(lit(weight))).collect()))
        census = ShuffleStats(
            sizes.total(), find_skewed_buckets(rows, sizes.total(), sizes)
        )
    num_partitions = _estimate_num_partitions(rows, census.size)
    skewed_buckets = census.crowded
    if not skewed_buckets:
        return transform(rows.repartition(num_partitions, CLUSTER_COLUMN))
    clustered = rows.filter(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, CLUSTER_COLUMN
    )
    return transform(clustered).unionByName(
        (skew_transform or transform)(rows.filter(bucket.isin(skewed_buckets)))
    )
