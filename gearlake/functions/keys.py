"""Surrogate keys: SHA-256 over the fields that identify a row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)


def concat_key_fields(fields: Sequence[str]) -> Column:
    """Concatenate the fields as strings with no delimiter; return null if any field is null."""
    return concat(*[col(field).cast("string") for field in fields])


def hash_key(fields: Sequence[str]) -> Column:
    """Return the SHA-256 hash of :func:`concat_key_fields`, used as the id in stored tables.

    ``("1", "23")`` and ``("12", "3")`` collide; :func:`null_safe_key` distinguishes them.
    """
    return sha2(concat_key_fields(fields), 256)


def hash_key_sql(fields: Sequence[str]) -> str:
    """Return :func:`hash_key` as a SQL expression, for tables that compute their id on read."""
    cast_exprs = ", ".join(f"CAST(`{field}` AS string)" for field in fields)
    return f"sha2(concat({cast_exprs}), 256)"


def compress_key(column: str, fields: Sequence[str]) -> Column:
    """Return null if ``column`` equals the :func:`hash_key` of ``fields``, else wrap it in an array.

    Hashes compress poorly, so rows are shuffled in this form. :func:`decompress_key` reverses it.
    """
    return when(~col(column).eqNullSafe(hash_key(fields)), array(column))


def decompress_key(column: str, fields: Sequence[str]) -> Column:
    """Restore the original key from the output of :func:`compress_key`."""
    return when(isnull(column), hash_key(fields)).otherwise(col(column)[0])


def null_safe_key(fields: Sequence[str]) -> Column:
    """Build an unambiguous, non-null hash key, encoding fields as ``length:text`` (``-`` if null)."""
    values = [col(field).cast("string") for field in fields]
    encoded = [
        concat(length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(value, lit("-")) for value in encoded]), 256)


def set_hash(column: str) -> Column:
    """Aggregate a group of distinct values into a set fingerprint without collecting them.

    XORing 128 hash bits per value is order-independent, so equal sets get equal fingerprints and
    collisions between different sets are extremely unlikely.
    """
    hash_parts = [
        bit_xor(xxhash64(lit(seed), column)).alias(f"half_{seed}") for seed in (1, 2)
    ]
    return struct(*hash_parts)
