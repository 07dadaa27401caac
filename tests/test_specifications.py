"""Test every job against its SQL specification on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gearlake.jobs import discover_jobs
from gearlake.specs import get_spec_sql
from tests.support import assert_matches_sql, get_physical_plan, get_sample_dir

JOBS = discover_jobs()

# Physical operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
    if sql := get_spec_sql(JOBS[name]):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since small jobs spend most of their time planning."""
    data_dirs = {
        "sample": get_sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, data): pool.submit(check, spark, name, data_dirs[data])
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_job_runs_and_matches_sql_spec(outcomes, name, data):
    outcomes[name, data].result()


def test_query_uses_column_pruning_and_predicate_pushdown(spark):
    plan = get_physical_plan(
        JOBS["best_covered_vehicle"](spark, get_sample_dir("sf0.001"))
    )
    assert (
        "ReadSchema: struct<codigo_fabricante:string,marca:string,modelo:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(codigo_fabricante), IsNotNull(marca)]" in plan
