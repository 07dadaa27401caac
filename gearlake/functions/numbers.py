"""Helpers for Brazilian-format numbers, with a decimal comma and a dot as thousands separator."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, translate, trim, when

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "1f" and hexadecimal.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_GROUPED_DECIMAL_PATTERN = r"\A[+-]?[0-9]{1,3}(\.[0-9]{3})++,[0-9]+\z"


def decimal_comma(text: Column | str) -> Column:
    """Parse text like ``1,5`` as a float; return null if it is not a finite decimal number."""
    normalized = translate(trim(text), ",", ".")
    number = normalized.try_cast("float")
    return when(
        normalized.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )


def grouped_decimal(text: Column | str) -> Column:
    """Parse text like ``1.234,56`` as a float; return null if it has no thousands separators."""
    return when(
        trim(text).rlike(_GROUPED_DECIMAL_PATTERN),
        decimal_comma(translate(text, ".", "")),
    )


def round_float(number: Column | str, digits: int = 1) -> Column:
    """Cast ``number`` to a 32-bit float and round its exact value, with ties away from zero."""
    column = col(number) if isinstance(number, str) else number
    return F.round(column.cast("float"), digits)
