"""Parser for CSV files whose column order and header spelling vary between files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    length,
    lit,
    nullifzero,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from gearlake.functions.text import slug

# Match a comma followed by a quoted field (inner quotes escaped by doubling) or an unquoted field.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def _fields(line: Column | str) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))


def csv_records(files: DataFrame, content: str = "content") -> DataFrame:
    """Parse CSV files into the record format defined in :mod:`gearlake.sources.records`.

    Each non-empty line after the header is a record with a 1-based ``position``. Values remain
    untrimmed strings, which preserves leading zeros; empty values become null.
    """
    lines = array_remove(split(regexp_replace(content, "\\A\ufeff", ""), "\r?\n"), "")
    header = transform(_fields(get(content, 0)), lambda name: slug(name))
    return (
        files.withColumn(content, lines)
        .withColumn("header", header)
        .select("*", posexplode_outer(content).alias("position", "cells"))
        .drop(content)
        .withColumn("position", nullifzero("position"))
        .withColumn("cells", transform(_fields("cells"), _unquote))
    )
