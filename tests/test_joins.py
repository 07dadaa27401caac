"""Test that skew-aware joins match Spark's native joins and split hot keys across partitions."""

import random

import pytest
from pyspark.sql.functions import lit, repeat

from gearlake.functions.nulls import not_null
from gearlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    null_safe_join,
    unmatched,
)
from gearlake.operators.salting import fanout_join, full_lookup_join
from tests.support import (
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("no_broadcast")


def create_join_input(spark, column, rows_per_key):
    """Create the given number of rows per key, using low-cardinality values to produce many duplicates."""
    rng = random.Random(column)
    rows = [
        (key, rng.randrange(9))
        for key, count in rows_per_key.items()
        for _ in range(count)
    ]
    return create_df(spark, rng.sample(rows, len(rows)), f"key string, {column} int")


def create_skewed_df(spark, hot_key_expr):
    """Create a DataFrame where a third of the rows are keyed by ``hot_key_expr`` and the rest have unique keys."""
    return spark.range(30_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key_expr}, id) key", "id"
    )


@pytest.fixture
def left(spark):
    return create_join_input(
        spark, "a", {"both": 40, "left": 60, "right": 1, "lone": 30, "few": 2, None: 25}
    )


@pytest.fixture
def right(spark):
    return create_join_input(
        spark,
        "b",
        {"both": 30, "left": 1, "right": 70, "spare": 30, "few": 2, None: 25},
    )


@pytest.mark.parametrize("cell_rows", [5, 10_000])
@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_fanout_join_matches_native_join(left, right, how, cell_rows):
    salted_df = fanout_join(left, right, ["key"], how, cell_rows)
    assert_rows_equal(salted_df, collect_rows(left.join(right, "key", how)))


def test_fanout_join_rejects_unsupported_join_type(left, right):
    with pytest.raises(ValueError, match="left_anti"):
        fanout_join(left, right, ["key"], "left_anti")


@pytest.mark.parametrize("cell_rows", [5, 10_000])
def test_full_lookup_join_matches_native_join(left, right, cell_rows):
    lookup_df = right.groupBy("key").count()
    salted_df = full_lookup_join(left, lookup_df, ["key"], cell_rows)
    assert_rows_equal(salted_df, collect_rows(left.join(lookup_df, "key", "full")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(left, right, how):
    lookup_df = right.groupBy("key").count()
    assert_rows_equal(
        lookup_join(left, lookup_df, ["key"], how),
        collect_rows(left.join(lookup_df, "key", how)),
    )


def test_null_safe_join_matches_nulls(spark):
    left_df = create_df(spark, [(1, None), (2, ""), (3, "x")], "a int, key string")
    right_df = create_df(spark, [(None, 4), ("x", 5)], "key string, b int")
    assert_rows_equal(
        null_safe_join(left_df, right_df, ["key"]), [(1, None, 4), (3, "x", 5)]
    )


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10_000, True), (10, False)])
def test_unmatched_returns_same_rows_with_or_without_broadcast(
    left, right, max_bytes, broadcast
):
    unmatched_df = unmatched(left, right, ["key"], max_bytes)
    assert_rows_equal(unmatched_df, collect_rows(left.filter("key = 'lone'")))
    assert ("Broadcast" in get_physical_plan(unmatched_df)) == broadcast


def test_left_fanout_join_salts_hot_key_on_right_side(spark, settings):
    settings({"spark.sql.shuffle.partitions": "16"})
    vehicles_df = create_skewed_df(spark, 0)
    products_df = vehicles_df.select("key").distinct()
    assert (
        get_max_partition_fraction(
            fanout_join(products_df, vehicles_df, ["key"], "left", cell_rows=10**9)
        )
        > 0.33
    )
    assert (
        get_max_partition_fraction(
            fanout_join(products_df, vehicles_df, ["key"], "left", cell_rows=50)
        )
        < 0.1
    )


@pytest.mark.parametrize("key", ["0", "NULL"])
def test_full_lookup_join_salts_hot_key(spark, settings, key):
    settings(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    lookup_df = spark.range(100).toDF("key")
    assert (
        get_max_partition_fraction(
            full_lookup_join(create_skewed_df(spark, key), lookup_df, ["key"], 50)
        )
        < 0.1
    )


@pytest.mark.parametrize("key", ["0", "if(id = 3, NULL, 0)"])
def test_lookup_join_uses_aqe_skew_join_after_aggregation(spark, settings, key):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    facts_df = create_skewed_df(spark, key).filter(not_null("key"))
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"], "left")
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_broadcast_if_small_uses_uncompressed_size(spark):
    facts_df = spark.range(1000)
    compressible_df = spark.range(10).withColumn("text", repeat(lit("x"), 10_000))
    assert "Broadcast" in get_physical_plan(
        facts_df.join(broadcast_if_small(compressible_df, 200_000), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        facts_df.join(broadcast_if_small(compressible_df, 50_000), "id")
    )
