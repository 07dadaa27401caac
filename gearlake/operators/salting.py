"""Salted equi-joins for skew that adaptive query execution (AQE) cannot handle.

Spark splits a skewed join only by input size in bytes, and never on the null-supplying side of an
outer join. These joins count rows per key first. Each hot key is then salted into a grid of cells
of about ``cell_rows`` output rows, and the sides are joined on key and salt. The result is
identical to the plain join, which is used when there are no hot keys.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from gearlake.functions.nulls import any_null
from gearlake.session import get_shuffle_partitions

CELL_ROWS = 25_000

# Maximum cells per task for one key, which is enough for hash partitioning to balance them.
CELLS_PER_TASK = 64

# Caps the broadcast list of hot keys. A key beyond the cap is joined unsalted, and accounts for
# at most one ten-thousandth of the work.
MAX_SPLIT_KEYS = 10_000

# When keys are mostly unique, only those in the largest hash buckets are counted.
BUCKETS, FULLEST_BUCKETS = 8192, 512


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Run a many-to-many ``inner``, ``left`` or ``full`` join, salting hot keys on either side.

    If any key is hot, the partition count is fixed: small inputs can produce a large output, and
    AQE would otherwise coalesce the salted partitions.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"cannot salt a {how!r} join")
    keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    key_counts = keys.groupBy(*on).agg(
        count_if("_is_left").alias("_left"), count_if(~col("_is_left")).alias("_right")
    )
    if (grids := _plan_salt_grids(key_counts, on, cell_rows)) is None:
        return left.join(right, list(on), how)
    return _join_on_salt(
        left, right, list(on), how, grids, get_shuffle_partitions(left.sparkSession)
    )


def full_lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Full outer join facts to a lookup table with one row per key, salting any hot keys.

    Intended for mostly unique fact keys. Counting every key would need an extra shuffle, so hash
    buckets are counted first.
    """
    bucket = pmod(xxhash64(*on), lit(BUCKETS))
    counts = Counter(dict(facts.groupBy(bucket).count().collect()))
    mean_bucket_size = counts.total() / BUCKETS
    skew_threshold = max(cell_rows, 2 * mean_bucket_size)
    hot_buckets = [
        bucket_id
        for bucket_id, size in counts.most_common(FULLEST_BUCKETS)
        if size > skew_threshold
    ]
    if not hot_buckets:
        return facts.join(lookup, list(on), "full")
    candidates = facts.filter(bucket.isin(hot_buckets)).groupBy(*on)
    counts = candidates.agg(count("*").alias("_left"), lit(1).alias("_right"))
    return _join_on_salt(
        facts, lookup, list(on), "full", _plan_salt_grids(counts, on, cell_rows)
    )


def _plan_salt_grids(
    key_counts: DataFrame, on: Sequence[str], cell_rows: int
) -> DataFrame | None:
    """Return the number of salts per side for the hottest keys, or None if no key is hot.

    Cells are kept as square as possible to minimise replication. A side never gets more salts
    than it has rows, so a replicated row is guaranteed to have a match.
    """
    spark = key_counts.sparkSession
    left, right = (greatest(side, lit(1.0)) for side in ("_left", "_right"))
    output_rows = when(any_null(on), left + right).otherwise(left * right)
    num_cells = ceil(
        least(
            output_rows / cell_rows, lit(CELLS_PER_TASK * get_shuffle_partitions(spark))
        )
    )
    right_salts = least(ceil(sqrt(num_cells * right / left)), num_cells, right).cast(
        "int"
    )
    left_salts = least(ceil(num_cells / right_salts), left).cast("int")
    hot_keys = (
        key_counts.filter(output_rows > cell_rows)
        .orderBy(output_rows.desc())
        .select(*on, left_salts.alias("_left_parts"), right_salts.alias("_right_parts"))
        .limit(MAX_SPLIT_KEYS)
        .toArrow()
    )
    return broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


def _salt_hash(df: DataFrame) -> Column:
    """Hash each row's non-map columns together with its partition ID.

    The hash is independent of row order, so a retried task produces the same salts. The partition
    ID still spreads duplicate rows across salts.
    """
    hashable_columns = [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
    return expr(f"hash(spark_partition_id(), {', '.join(hashable_columns)})")


def _salt_and_replicate(
    df: DataFrame, on: list[str], grids: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side.

    Rows with a null join key never match, so they use the unbounded hash as their salt.
    """
    own_salts, other_salts = (
        coalesce(f"_{side}_parts", lit(1)) for side in (own, other)
    )
    row_hash = _salt_hash(df)
    salt = (
        when(any_null(on), row_hash)
        .when(own_salts > 1, pmod(row_hash, own_salts))
        .otherwise(0)
    )
    return (
        df.join(grids, on, "left")
        .withColumns({f"_{own}_part": salt, f"_{own}_copied": other_salts > 1})
        .withColumn(f"_{other}_part", explode(sequence(lit(0), other_salts - 1)))
        .drop("_left_parts", "_right_parts")
    )


def _join_on_salt(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    grids: DataFrame | None,
    num_partitions: int | None = None,
) -> DataFrame:
    if grids is not None:
        left = _salt_and_replicate(left, on, grids, own="left", other="right")
        right = _salt_and_replicate(right, on, grids, own="right", other="left")
        on = [*on, "_left_part", "_right_part"]
    if num_partitions:
        left = left.repartition(num_partitions, *on)
        right = right.repartition(num_partitions, *on).hint("merge")
    joined = left.join(right, on, how)
    if grids is None:
        return joined
    # An unmatched replica has its match in another cell, so drop its null-padded row.
    is_matched = isnotnull("_left_copied") & isnotnull("_right_copied")
    filtered = joined.filter(is_matched | ~coalesce("_left_copied", "_right_copied"))
    return filtered.drop("_left_part", "_right_part", "_left_copied", "_right_copied")
