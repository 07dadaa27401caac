"""Null-check predicates."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import isnull


def any_null(fields: Sequence[str]) -> Column:
    """Check whether any of the fields is null."""
    return reduce(or_, [isnull(field) for field in fields])


def not_null(*fields: str) -> Column:
    """Check that no field is null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return ~any_null(fields)
