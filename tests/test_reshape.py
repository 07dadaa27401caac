"""Test the column header and table reshaping operators."""

from itertools import product

import pytest
from pyspark.sql.functions import lit, upper

from gearlake.functions.text import slug_name
from gearlake.operators import headers
from gearlake.operators.labels import TopLabels, column_names
from gearlake.operators.partitioning import rebalance_scan
from gearlake.operators.reshape import (
    find_missing_combinations,
    pivot_first,
    repeat_rows,
    explode_delimited,
)
from tests.awkward import at
from tests.support import assert_rows_equal, create_df, get_max_partition_fraction

CELLS = [
    ("p", "a", None, 1),
    ("p", "a", "late", 3),
    ("p", "a", "first", 2),
    ("p", "rare", "x", 4),
    ("p", None, "unnamed", 5),
    (None, "b", "", 6),
    ("q", "rare", None, 7),
]
CELL_SCHEMA = "key string, name string, value string, place int"


def test_headers_are_slugified_prefixed_and_converted_to_snake_case(spark):
    df = headers.slug_headers(spark.sql("SELECT 1 AS `Código (Fab.)`, 2 AS dt_insert"))
    assert df.columns == ["codigo-fab", "dt-insert"]
    renamed_df = headers.underscore_column_names(headers.prefix_headers(df, "produto-"))
    assert renamed_df.columns == ["produto_codigo_fab", "produto_dt_insert"]


@pytest.mark.parametrize("names", [["Cor", "COR!"], ["%", "a"]])
def test_duplicate_or_empty_header_slugs_are_rejected(spark, names):
    with pytest.raises(ValueError, match="empty or clash"):
        headers.slug_headers(spark.sql("SELECT 1, 2").toDF(*names))


def test_load_time_is_constant_and_can_be_overridden(spark):
    df = spark.range(100, numPartitions=4)
    assert headers.with_load_time(df).select("dt_insert").distinct().count() == 1
    assert_rows_equal(headers.with_load_time(spark.range(1), at(7, 1)), [(0, at(7, 1))])


def test_convert_columns_raises_on_missing_columns_unless_skipped(spark):
    df = spark.sql("SELECT 'x' AS a")
    assert_rows_equal(
        headers.convert_columns(df, ["a", "b"], upper, skip_absent=True), [("X",)]
    )
    with pytest.raises(ValueError, match="lacks the columns b"):
        headers.convert_columns(df, ["a", "b"], upper)


def test_explode_delimited_preserves_empty_and_padded_tokens(spark):
    df = create_df(spark, [(1, "a|| b|"), (2, ""), (3, None)], "id int, list string")
    expected = [(1, "a", 1), (1, "", 2), (1, " b", 3), (1, "", 4), (2, "", 1)]
    assert_rows_equal(explode_delimited(df, "list", "|"), [row[:2] for row in expected])
    assert_rows_equal(
        explode_delimited(df, "list", "|", "position"), [*expected, (3, None, None)]
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = create_df(
        spark, [("a", 1001), ("b", 1), ("c", 0)], "id string, times long"
    )
    repeated_df = repeat_rows(counts_df, "times", run_rows=10)
    assert_rows_equal(
        repeated_df, [*[("a", number) for number in range(1, 1002)], ("b", 1)]
    )
    assert get_max_partition_fraction(repeated_df) < 0.4


def test_pivot_takes_first_non_null_value(spark):
    pivoted_df = pivot_first(create_df(spark, CELLS, CELL_SCHEMA), ["key"], ["a", "b"])
    assert_rows_equal(
        pivoted_df, [("p", "first", None), (None, None, ""), ("q", None, None)]
    )


def test_column_names_raises_when_limit_is_exceeded(spark):
    names_df = create_df(spark, CELLS, CELL_SCHEMA).select("name")
    assert column_names(names_df, limit=3) == ["a", "b", "rare"]
    with pytest.raises(ValueError, match="over 2 columns"):
        column_names(names_df, limit=2)


@pytest.mark.parametrize("limit", [1, 3])
def test_frequent_and_rare_labels_are_slugified_consistently(spark, limit):
    values = ["Cor", "Cor", "Nº 1,5", "%"]
    df = create_df(spark, [(value,) for value in [*values, None]], "label string")
    labels = TopLabels(df, "label", limit)
    assert (labels.common[0], labels.complete) == ("Cor", limit == 3)
    assert_rows_equal(
        df.select(labels.slug()), [*[(slug_name(value),) for value in values], (None,)]
    )


@pytest.mark.parametrize("sizes", [{}, {"page_bytes": 40, "broadcast_bytes": 0}])
def test_missing_combinations_equal_cross_join_minus_existing_pairs(spark, sizes):
    all_pairs = set(product(range(6), range(20)))
    existing_pairs = [
        (key, value) for key, value in all_pairs if key and value % key == 0
    ]
    missing_df = find_missing_combinations(
        create_df(
            spark, [*existing_pairs, *existing_pairs, (2, None)], "key long, value long"
        ),
        spark.range(6).toDF("key"),
        spark.range(20).toDF("value"),
        **sizes,
    )
    assert_rows_equal(missing_df, all_pairs - set(existing_pairs))


def test_rebalance_scan_only_repartitions_inputs_with_few_splits(spark):
    single_partition_df = spark.range(400, numPartitions=1).select(lit("same"))
    assert get_max_partition_fraction(rebalance_scan(single_partition_df)) == 0.25
    skewed_df = spark.range(1600, numPartitions=4).filter("id < 400")
    assert get_max_partition_fraction(rebalance_scan(skewed_df)) == 0.25
    well_partitioned_df = spark.range(400, numPartitions=5)
    assert rebalance_scan(well_partitioned_df) is well_partitioned_df
