"""Parse compatibility service responses: JSON arrays of objects with inconsistent keys and types.

Parsing an object as a string map with ``from_json`` preserves key order and duplicate keys, but
cannot distinguish ``2012`` from ``"2012"``. Every JSON string is therefore prefixed with the type
tag ``s`` first. ``from_json`` also ignores trailing content, so the body is wrapped in an outer
array that ends with a sentinel object. The sentinel's key is untagged and cannot occur in a body,
so finding it confirms that the whole body was parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    nullifzero,
    regexp_replace,
    substr,
    transform,
    when,
)

from gearlake.functions.text import slug

_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_TAGGED_STRING_PATTERN = r'(?s)"s?((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maximum number of keys to slugify once per response. Any others are slugified per occurrence.
_SHARED_KEYS = 100


def _parse_json_objects(responses: DataFrame, body: str) -> DataFrame:
    """Replace the body with type-tagged ``objects``, or null if it is not an array of objects."""
    tagged = regexp_replace(body, _STRING_PATTERN, '"s$1"')
    wrapped = concat(lit("["), tagged, lit(',[{"end":null}]]'))
    parsed = from_json(
        wrapped, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )
    return (
        responses.withColumn("_parsed", parsed)
        .selectExpr(
            "*",
            """CASE WHEN size(_parsed) = 2
                     AND map_keys(get(get(_parsed, 1), 0)) = array('end')
                     AND forall(get(_parsed, 0), object -> object IS NOT NULL)
                    THEN get(_parsed, 0) END AS objects""",
        )
        .drop(body, "_parsed")
    )


def _strip_type_tag(text: Column) -> Column:
    return substr(text, lit(2))


def _decode_string_or_integer(value: Column) -> Column:
    return when(value.startswith("s"), _strip_type_tag(value)).when(
        value.rlike(r"^-?\d+$"), value
    )


def _decode_value(value: Column) -> Column:
    as_json = regexp_replace(value, _TAGGED_STRING_PATTERN, '"$1"')
    return when(value.startswith("s"), _strip_type_tag(value)).otherwise(as_json)


def json_records(
    responses: DataFrame, body: str = "body", any_value: bool = False
) -> DataFrame:
    """Parse each response body into the :mod:`gearlake.sources.records` format.

    Strings are unchanged and integers are returned as strings. Other values become null, or their
    JSON text if ``any_value`` is set.
    """
    keys = expr(
        "array_distinct(flatten(transform(objects, object -> map_keys(object))))"
    )
    slugs = transform("_keys", lambda key: slug(_strip_type_tag(key)))
    objects = (
        _parse_json_objects(responses, body)
        .withColumn("_keys", F.slice(keys, 1, _SHARED_KEYS))
        .withColumn("_slugs", map_from_arrays("_keys", slugs))
        .selectExpr(
            "*",
            "posexplode_outer(concat(array(map()), objects)) AS (position, _object)",
        )
    )
    return objects.withColumns(
        {
            "position": nullifzero("position"),
            "header": transform(
                map_keys("_object"),
                lambda key: coalesce(col("_slugs")[key], slug(_strip_type_tag(key))),
            ),
            "cells": transform(
                map_values("_object"),
                _decode_value if any_value else _decode_string_or_integer,
            ),
        }
    ).drop("objects", "_keys", "_slugs", "_object")


def extract_json_fields(responses: DataFrame, body: str = "body") -> DataFrame:
    """Return one row per object and key (``field``), with the ``json_type`` of its first value."""
    return (
        _parse_json_objects(responses, body)
        .selectExpr("* EXCEPT (objects)", "explode_outer(objects) AS _object")
        .selectExpr("*", "explode(array_distinct(map_keys(_object))) AS _key")
        .selectExpr(
            "* EXCEPT (_object, _key)",
            "substr(_key, 2) AS field",
            """CASE coalesce(left(_object[_key], 1), 'n')
                    WHEN 'n' THEN 'null' WHEN 's' THEN 'string'
                    WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
                    WHEN '[' THEN 'array' WHEN '{' THEN 'object'
                    ELSE 'number' END AS json_type""",
        )
    )
