"""Compare approximate aggregates with exact results on sample and edge-case tables."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from gearlake.analytics import estimates
from gearlake.plans.links import get_sold_codes
from gearlake.sources.tables import read_catalog, read_table
from tests.awkward import at
from tests.support import (
    assert_rows_equal,
    collect_rows,
    get_sample_dir,
    run_duckdb_query,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return get_sample_dir("sf0.01") if request.param == "sample" else awkward_dir


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("max_broadcast_codes", [0, estimates.MAX_BROADCAST_CODES])
def test_codes_per_vehicle_estimates_are_within_tolerance(
    spark, data_dir, max_broadcast_codes
):
    attributes_df, aliases_df, vehicles_df = read_catalog(spark, data_dir)
    sold_codes_df = get_sold_codes(attributes_df, aliases_df)
    actual = collect_rows(
        estimates.estimate_codes_per_vehicle(
            sold_codes_df, vehicles_df, max_broadcast_codes
        )
    )
    sql = "SELECT marca, modelo, count(DISTINCT codigo_fabricante) FROM $sold_listings GROUP BY ALL"
    exact_counts = {
        (make, model): count for make, model, count in run_duckdb_query(data_dir, sql)
    }
    assert_rows_equal([row[:2] for row in actual], exact_counts)
    assert all(
        is_within_tolerance(estimate, exact_counts[make, model])
        for make, model, estimate in actual
    )


def test_per_pull_and_cumulative_fitment_estimates_are_within_tolerance(
    spark, data_dir
):
    fitments_by_pull = {
        pull: set()
        for (pull,) in run_duckdb_query(data_dir, "SELECT dt_insert FROM vehicle_feed")
    }
    sql = "SELECT * EXCLUDE (id, fabricante) FROM $feed_trims WHERE id IS NOT NULL"
    for *fitment, pull in run_duckdb_query(data_dir, sql):
        fitments_by_pull[pull].add(tuple(fitment))
    actual = sorted(
        collect_rows(estimates.approx_fitments_across_pulls(spark, data_dir))
    )
    seen = set()
    assert [row[0] for row in actual] == sorted(fitments_by_pull)
    for pull, per_pull, cumulative in actual:
        seen |= fitments_by_pull[pull]
        assert is_within_tolerance(
            per_pull, len(fitments_by_pull[pull])
        ) and is_within_tolerance(cumulative, len(seen))


def test_incremental_sketch_update_handles_late_and_duplicate_records(
    spark, lake, awkward_dir
):
    feed_df = read_table(spark, awkward_dir, "vehicle_feed")
    received_at = col("received_at")
    estimates.update_pull_sketches(lake, feed_df.filter(received_at < lit(at(6, 19))))
    table = estimates.update_pull_sketches(
        lake, feed_df.filter(received_at >= lit(at(6, 18)))
    )
    expected_df = estimates.approx_fitments_across_pulls(spark, awkward_dir)
    assert_rows_equal(
        estimates.estimate_distinct_fitments(table.read()), collect_rows(expected_df)
    )


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT categoria, measure, list(value ORDER BY value) FROM $measure_values GROUP BY ALL"
    values_by_group = {
        (category, measure): values
        for category, measure, values in run_duckdb_query(data_dir, sql)
    }
    actual = collect_rows(estimates.approx_measure_quantiles(spark, data_dir))
    expected = [
        (*group, p, len(values_by_group[group]))
        for group in values_by_group
        for p in estimates.PERCENTILES
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for category, measure, percentile, count, value in actual:
        values, tolerance = values_by_group[category, measure], count / 100 + 1
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_hot_codes_are_exactly_those_meeting_frequency_threshold(spark, data_dir):
    sql = """SELECT codigo_fabricante, count(*) AS n FROM vehicle_feed
             WHERE codigo_fabricante IS NOT NULL GROUP BY 1 QUALIFY n >= 0.002 * sum(n) OVER ()"""
    assert_rows_equal(
        estimates.approx_hot_codes(spark, data_dir), run_duckdb_query(data_dir, sql)
    )


def test_finds_hot_code_when_cardinality_far_exceeds_counters(spark):
    code_expr = "CASE WHEN id % 500 = 0 THEN 'hot' WHEN id % 1001 = 1 THEN 'warm' ELSE string(id) END"
    feed_df = spark.range(200_000, numPartitions=8).selectExpr(
        f"{code_expr} AS codigo_fabricante"
    )
    assert_rows_equal(estimates.find_frequent_codes(feed_df, 0.002), [("hot", 400)])
