"""Helpers for building small inputs and comparing Spark results with expected rows."""

import math
import os
from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gearlake.sources.tables import SCHEMAS
from gearlake.specs import expand_fragments


def get_sample_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples, using Arrow so that no task needs a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df):
    """Return the fraction of all rows that are in the largest partition."""
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.select("*", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def database(data_dir):
    """Return an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.read_parquet(file_glob).create_view(name)
    return connection


def run_duckdb_query(data_dir, sql):
    """Query the input tables in DuckDB and return the rows, expanding any library ``$fragments``."""
    return collect_rows(database(data_dir).sql(expand_fragments(sql)).to_arrow_table())


def plain(value):
    """Normalize a value to a hashable, engine-independent form."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, datetime):
        return round(value.timestamp() * 1_000_000)
    return value


def collect_rows(table):
    """Collect the rows of a DataFrame or Arrow table as normalized tuples."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(
        zip(*[map(plain, column.to_pylist()) for column in arrow_table.columns])
    )


def _is_close(first, second):
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_counts = Counter(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected_counts = Counter(map(plain, expected))
    extra, missing = (
        sorted(c.elements(), key=repr)
        for c in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    within_tolerance = all(
        len(a) == len(b) and all(map(_is_close, a, b)) for a, b in zip(extra, missing)
    )
    assert (
        len(extra) == len(missing) and within_tolerance
    ), f"{len(extra)} unexpected rows: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that a result matches its reference SQL, which may omit only a trailing ``dt_insert``."""
    expected = database(data_dir).sql(sql).to_arrow_table()
    column_names = expected.column_names
    assert result_df.columns in (column_names, [*column_names, "dt_insert"])
    assert_rows_equal(result_df.select(*column_names), collect_rows(expected))
