"""Reshaping operators: explode delimited lists, pivot rows and maps, find missing combinations."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    least,
    lit,
    map_from_entries,
    min_by,
    pmod,
    posexplode_outer,
    sequence,
    split,
    struct,
    when,
)

from gearlake.operators.joins import MAX_BROADCAST_BYTES, row_bytes
from gearlake.operators.partitioning import CLUSTER_COLUMN, transform_clustered
from gearlake.operators.salting import fanout_join
from gearlake.session import materialize_summing, get_shuffle_partitions

# Per-row limits: the approximate size of an array of values, and the number of copies generated.
PAGE_BYTES = 64 * 2**10
COPIES_PER_TASK = 25_000


def explode_delimited(
    df: DataFrame, column: str, separator: str, position: str | None = None
) -> DataFrame:
    """Split ``column`` on ``separator`` and explode it, without trimming or dropping elements.

    A null list produces no rows. If ``position`` is given, a column of that name holds each
    element's 1-based index, and a null list produces one row with a null position.
    """
    elements = split(column, re.escape(separator))
    if position is None:
        return df.withColumn(column, explode(elements))
    return (
        df.select("*", posexplode_outer(elements).alias(position, "_piece"))
        .withColumns({column: col("_piece"), position: col(position) + 1})
        .drop("_piece")
    )


def repeat_rows(
    df: DataFrame, count_col: str, run_rows: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with the 1-based copy number.

    Large counts are split into chunks of ``run_rows`` and distributed across tasks.
    """
    count, start = col(count_col), col("_first")
    chunks = df.filter(count > 0).withColumn(
        "_first", explode(sequence(lit(1), count, lit(run_rows)))
    )
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn(
            count_col, explode(sequence(start, least(start + run_rows - 1, count)))
        )
        .drop("_first")
    )


def pivot_first(
    long_df: DataFrame, key: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Pivot ``(name, value, place)`` rows to one row per key, with a column for each of ``names``.

    Each column takes its first non-null value ordered by ``place``. Values are aggregated before
    being collected into a map, so the cost per row does not grow with the number of columns.
    """
    first_value = min_by("value", when(isnotnull("value"), col("place")))
    entry = when(isnotnull("name") & isnotnull("value"), struct("name", "value"))

    def aggregate_to_map(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(CLUSTER_COLUMN, *key, "name")
            .agg(first_value.alias("value"))
            .groupBy(CLUSTER_COLUMN, *key)
            .agg(map_from_entries(collect_list(entry)).alias("_cells"))
            .drop(CLUSTER_COLUMN)
        )

    maps = transform_clustered(
        long_df.select(*key, "name", "value", "place"), key, aggregate_to_map
    )
    return map_to_columns(maps, "_cells", names)


def map_to_columns(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace a map column with one column for each key in ``names``."""
    map_col = col(column)
    return df.select(
        *df.drop(column).columns, *[map_col[name].alias(name) for name in names]
    )


def find_missing_combinations(
    observed: DataFrame,
    keys: DataFrame,
    values: DataFrame,
    page_bytes: int = PAGE_BYTES,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the combinations of ``keys`` and non-null ``values`` missing from ``observed``.

    Keys and values must be distinct. Values are collected into pages of bounded size, and each
    key's observed values are subtracted from every page, so only missing combinations are exploded
    into rows.
    """
    (value_col,) = values.columns
    values, size_bytes = materialize_summing(values, row_bytes())
    last_page = size_bytes // page_bytes
    page = pmod(F.hash(value_col), lit(last_page + 1)).alias("_page")
    expected = values.groupBy(page).agg(collect_list(value_col).alias("_wanted"))
    actual = observed.groupBy(*keys.columns, page).agg(
        collect_set(value_col).alias("_had")
    )
    paged = keys.withColumn("_page", explode(sequence(lit(0), lit(last_page))))
    paged = paged.join(actual, [*keys.columns, "_page"], "left")
    if size_bytes <= broadcast_bytes:
        paged = paged.join(broadcast(expected), "_page")
    else:
        paged = fanout_join(paged, expected, ["_page"])
    missing = array_except("_wanted", coalesce("_had", array()))
    return paged.select(*keys.columns, explode(missing).alias(value_col))
