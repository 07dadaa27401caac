"""Helpers for epoch-microsecond timestamps, the format recorded in table versions."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from gearlake.columns import LOAD_TIME

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def timestamp_literal(micros: int | None) -> Column:
    """Return a timestamp literal, or null. Filters on it are pushed down to the Parquet scan."""
    return timestamp_micros(lit(micros).cast("bigint"))


def get_latest_load_time(*tables: DataFrame) -> int | None:
    """Return the latest load time across the tables, or None if all are empty."""
    load_times_df = reduce(DataFrame.union, [df.select(LOAD_TIME) for df in tables])
    return load_times_df.select(unix_micros(F.max(LOAD_TIME))).first()[0]
