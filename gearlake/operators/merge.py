"""Upserts, expressed as joins or windows over plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    isnull,
    last,
    lit,
    row_number,
    struct,
    when,
)

from gearlake.functions.nulls import not_null
from gearlake.operators.salting import full_lookup_join

# Boolean column that flags source rows in a union of target and source.
INCOMING = "_incoming"


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by ``order_by``, then by the other columns. Nulls sort lowest.

    Uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*key, *order_by)]
    deduplicated = df.groupBy(*key).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_best")
    )
    return deduplicated.select(*key, "_best.*").select(*df.columns)


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if ``key`` has duplicate non-null values, as a strict merge does."""
    duplicate = (
        df.filter(not_null(key)).groupBy(key).count().filter("count > 1").first()
    )
    if duplicate:
        raise ValueError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times in the source"
        )


def merge_changes(
    target: DataFrame, source: DataFrame, key: str, delete_unmatched: bool = False
) -> DataFrame:
    """Match ``source`` to ``target`` and label every row with its merge ``action``.

    Matched target rows, including duplicates, are ``updated`` with the source values. Unmatched
    target rows are ``kept``, or ``deleted`` if ``delete_unmatched`` is set. Unmatched source rows
    are ``inserted``. Null keys never match.

    Source keys must be unique. If the source comes from :func:`deduplicate_by_key`, the join reuses
    that shuffle instead of shuffling the source again.
    """
    unmatched_action = lit("deleted" if delete_unmatched else "kept")
    values = struct(*[name for name in target.columns if name != key])
    existing = target.filter(not_null(key)).select(key, values.alias("_old"))
    joined = full_lookup_join(existing, source.select(key, values.alias("_new")), [key])
    action = (
        when(isnull("_old"), "inserted")
        .when(isnull("_new"), unmatched_action)
        .otherwise("updated")
    )
    return (
        joined.select(
            action.alias("action"), key, coalesce("_new", "_old").alias("_row")
        )
        .select("action", key, "_row.*")
        .select("action", *target.columns)
        .union(target.filter(isnull(key)).select(unmatched_action, "*"))
    )


def merge_sorted(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    delete_unmatched: bool = False,
) -> DataFrame:
    """Combine :func:`deduplicate_by_key` and :func:`merge_changes` in a single sort.

    ``df`` is the union of target and source. No shuffle is needed if it is partitioned by a subset
    of ``key``, which must be neither null nor skewed. Returns ``action`` and the non-key columns.
    """
    value_cols = df.drop(*key, INCOMING).columns
    sort_cols = [
        INCOMING,
        *order_by,
        *[name for name in value_cols if name not in order_by],
    ]
    key_window = Window.partitionBy(*key).orderBy(*map(desc, sort_cols))
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {f"_best_{name}": first(name).over(full_window) for name in sort_cols}
        | {
            "_is_new": (row_number().over(key_window) == 1)
            & last(INCOMING).over(full_window)
        }
    )
    in_source = col(f"_best_{INCOMING}")
    unmatched_action = "deleted" if delete_unmatched else "kept"
    action = (
        when(col("_is_new"), "inserted")
        .when(in_source, "updated")
        .otherwise(unmatched_action)
    )
    values = [
        when(in_source, col(f"_best_{c}")).otherwise(col(c)).alias(c)
        for c in value_cols
    ]
    return ranked.filter(f"_is_new OR NOT {INCOMING}").select(
        action.alias("action"), *values
    )


def apply_changes(changes: DataFrame) -> DataFrame:
    """Build the merged table from the output of :func:`merge_changes`, dropping deleted rows."""
    return changes.filter("action <> 'deleted'").drop("action")
