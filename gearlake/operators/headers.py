"""Operators that rename, add or convert columns. Each is a single projection."""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit

from gearlake.columns import LOAD_TIME
from gearlake.functions.text import slug_name


def rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Rename every column, raising if a new name is empty or a case-insensitive duplicate."""
    old = df.columns
    new = [rename(name) for name in old]
    name_counts = Counter(name.lower() for name in new)
    invalid = [
        f"{a!r} -> {b!r}"
        for a, b in zip(old, new)
        if not b or name_counts[b.lower()] > 1
    ]
    if invalid:
        raise ValueError(f"column names would be empty or clash: {', '.join(invalid)}")
    return df.toDF(*new)


def slug_headers(df: DataFrame) -> DataFrame:
    """``Código Fabricante`` becomes ``codigo-fabricante``."""
    return rename_columns(df, slug_name)


def prefix_headers(df: DataFrame, prefix: str) -> DataFrame:
    """Add ``prefix`` to every column name to avoid ambiguous columns in a join."""
    return rename_columns(df, lambda name: prefix + name)


def hyphenate_column_names(df: DataFrame) -> DataFrame:
    """Replace underscores with hyphens to match the naming convention of stored layer tables."""
    return rename_columns(df, lambda name: name.replace("_", "-"))


def underscore_column_names(df: DataFrame) -> DataFrame:
    """Replace hyphens with underscores so names need no quoting in SQL or the warehouse."""
    return rename_columns(df, lambda name: name.replace("-", "_"))


def load_time(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a column, defaulting to the write time (the same for all rows)."""
    return current_timestamp() if timestamp is None else lit(timestamp)


def with_load_time(df: DataFrame, timestamp: datetime | None = None) -> DataFrame:
    """Add the :func:`load_time` audit column."""
    return df.withColumn(LOAD_TIME, load_time(timestamp))


def convert_columns(
    df: DataFrame,
    columns: Sequence[str],
    convert: Callable[[str], Column],
    skip_absent: bool = False,
) -> DataFrame:
    """Replace each of ``columns`` with ``convert(name)``.

    Missing columns raise an error unless ``skip_absent`` is set.
    """
    missing = [name for name in columns if name not in df.columns]
    if missing and not skip_absent:
        raise ValueError(f"the table lacks the columns {', '.join(missing)}")
    return df.withColumns(
        {name: convert(name) for name in columns if name not in missing}
    )
