"""Test ranking and median operators against Python reference results."""

import random
import statistics

import numpy as np
from pyspark.sql.functions import desc

from gearlake.operators.ranking import (
    weighted_mode,
    global_rank,
    compute_median_bounds,
    top_k,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan


def test_top_k_applies_group_limit_before_shuffle(spark):
    df = spark.range(11).selectExpr("if(id < 10, 'many', NULL) AS group", "id")
    top_df = top_k(df, ["group"], [desc("id")], 2)
    assert_rows_equal(top_df, [("many", 9, 1), ("many", 8, 2), (None, 10, 1)])
    assert "Partial" in get_physical_plan(top_df)


def test_weighted_mode_sums_weights_and_breaks_ties_by_lowest_value(spark):
    rows = [(1, "b", 2), (1, "b", 2), (1, "a", 3), (2, "z", 1), (2, "Z", 1)]
    weighted_df = create_df(spark, rows, "group int, value string, weight int")
    assert_rows_equal(
        weighted_mode(weighted_df, ["group"], "value", "weight"), [(1, "b"), (2, "Z")]
    )


def test_global_rank_is_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    ranked_df = global_rank(spark.range(500), [desc("id")])
    assert_rows_equal(ranked_df, [(number, 500 - number) for number in range(500)])


def test_median_bounds_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "one": [7],
        "far apart": [-3e38, 3e38],
        "around zero": [-1, -1e-44, 0, 0, 1e-44, 2],
        "one bin": [1 + n / 1e5 for n in range(100)],
        "repeats": [rng.choice([1, 2, 2.5]) for _ in range(200)],
        None: [rng.gauss(0, 100) for _ in range(301)],
    }
    groups = {name: np.float32(values).tolist() for name, values in groups.items()}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result_df = compute_median_bounds(
        create_df(spark, rows, "name string, value float"), ["name"], "value"
    )
    expected = [
        (name, statistics.median_low(values), statistics.median_high(values))
        for name, values in groups.items()
    ]
    assert_rows_equal(result_df, expected)
