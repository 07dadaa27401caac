"""Helpers for keying input rows and joining results back to them.

Ids may be null or duplicated, and other columns may have any name. Operators therefore work on
narrow tables keyed by content, and join their results to the input rows at the end.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ["doc", "variant"]


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def text_digest() -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


class Corpus(NamedTuple):
    """``(doc, variant, text)`` rows, key expressions for input rows, and text size in bytes."""

    texts: DataFrame
    key: dict[str, Column]
    size: int


def build_keyed_corpus(docs: DataFrame) -> Corpus:
    """Key documents by ``doc``, which orders them by id, and ``variant``, for texts sharing an id.

    A null id is replaced by a surrogate of at least 2**62, derived from the text. ``variant`` is a
    64-bit hash of the text. Because it is shuffled with every fingerprint, it is set to 0 when
    there are no duplicate ids.
    """
    doc_id = col("doc_id").cast("long")
    text = text_or_empty()
    total_bytes, max_rows_per_id = (
        docs.groupBy(doc_id)
        .agg(F.sum(octet_length(text)).alias("size"), count(doc_id).alias("rows"))
        .agg(zeroifnull(F.sum("size")), zeroifnull(F.max("rows")))
        .first()
    )
    key = {
        "doc": coalesce(doc_id, shiftrightunsigned(xxhash64(text), 2) + 2**62),
        "variant": xxhash64(text) if max_rows_per_id > 1 else lit(0).cast("long"),
    }
    key_columns = [column.alias(name) for name, column in key.items()]
    return Corpus(docs.select(*key_columns, text.alias("text")), key, total_bytes)


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefix = "_found"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix = f"_{prefix}"
    return prefix


def annotate(
    df: DataFrame,
    join_keys: dict[str, Column],
    lookup: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup`` on ``join_keys`` computed from ``df``, and add columns from the match.

    ``build_columns`` receives the matching lookup row as a struct, or null if there is no match.
    The columns it returns replace any of the same name; all others pass through. The join is
    null-safe.
    """
    prefix = unused_column_prefix(df)
    key_columns = {f"{prefix}_{name}": key for name, key in join_keys.items()}
    conditions = [
        col(f"{prefix}_{name}").eqNullSafe(col(prefix)[name]) for name in join_keys
    ]
    joined = df.withColumns(key_columns).join(
        lookup.select(struct("*").alias(prefix)), conditions, how
    )
    return joined.withColumns(build_columns(col(prefix))).drop(prefix, *key_columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]
