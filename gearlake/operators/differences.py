"""Row-level diffs between tables that have no primary key and may contain duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from gearlake.operators.joins import MAX_BROADCAST_BYTES, null_safe_join, row_bytes
from gearlake.operators.partitioning import CLUSTER_COLUMN, transform_clustered
from gearlake.operators.reshape import repeat_rows
from gearlake.session import materialize_summing


def diff_rows(
    old: DataFrame, new: DataFrame, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows whose count differs between ``old`` and ``new``.

    ``copies`` is the count in ``new``, and ``delta`` is the change from ``old``. To reduce shuffle
    size for wide rows, set ``cluster_by`` to columns that group similar rows together.
    """

    def count_changes(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy(*rows.drop("_sign").columns).agg(
            count_if(col("_sign") > 0).alias("copies"), F.sum("_sign").alias("delta")
        )
        return counts.filter("delta <> 0").drop(CLUSTER_COLUMN)

    signed = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    return (
        transform_clustered(signed, cluster_by, count_changes)
        if cluster_by
        else count_changes(signed)
    )


def _exclude_rows(
    rows: DataFrame, excluded: DataFrame, cluster_by: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` with ``excluded``, broadcasting the latter if small to avoid a shuffle."""
    columns = rows.columns
    excluded, size_bytes = materialize_summing(excluded, row_bytes())
    if size_bytes <= MAX_BROADCAST_BYTES:
        return null_safe_join(rows, broadcast(excluded), columns, "left_anti")

    def exclude_with_window(tagged: DataFrame) -> DataFrame:
        is_excluded = F.max("_gone").over(Window.partitionBy(CLUSTER_COLUMN, *columns))
        return (
            tagged.withColumn("_gone", is_excluded).filter("NOT _gone").select(*columns)
        )

    def exclude_with_anti_join(tagged: DataFrame) -> DataFrame:
        left, right = (
            tagged.filter(condition).select(*columns)
            for condition in ("NOT _gone", "_gone")
        )
        return null_safe_join(left, right.hint("merge"), columns, "left_anti")

    tagged = rows.withColumn("_gone", lit(False)).union(
        excluded.withColumn("_gone", lit(True))
    )
    return transform_clustered(
        tagged, cluster_by or columns, exclude_with_window, exclude_with_anti_join
    )


def apply_diff(
    old: DataFrame, diff: DataFrame, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Apply a diff from :func:`diff_rows` to ``old`` to reconstruct the new table.

    A row whose count decreases is deleted entirely and reinserted with its new count, which avoids
    choosing which duplicates to drop.
    """
    count_decreased = col("delta") < 0
    insert_count = when(count_decreased, col("copies")).otherwise(col("delta"))
    additions = diff.select(*old.columns, insert_count.alias("_times"))
    inserts = additions.filter("_times = 1").union(
        repeat_rows(additions.filter("_times > 1"), "_times")
    )
    retained = _exclude_rows(
        old, diff.filter(count_decreased).select(*old.columns), cluster_by
    )
    return retained.union(inserts.drop("_times"))


def checksum(rows: DataFrame) -> tuple:
    """Compute an order-independent checksum of a table without shuffling its rows."""
    # Spark's hash functions skip nulls, so include null flags to capture their positions.
    digest = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return tuple(rows.select(count("*"), F.sum(digest.cast("decimal(28, 0)"))).first())
