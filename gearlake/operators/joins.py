"""Many-to-few joins, written so that Spark can split skewed keys automatically.

For many-to-many joins, and for skewed keys on the null-supplying side of an outer join, see
:mod:`gearlake.operators.salting`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from gearlake.session import materialize_summing

MAX_BROADCAST_BYTES = 32 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality. Join keys keep their position among the left columns."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed facts to a lookup table (inner, left, semi or anti). Null keys never match.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle, and a lookup just aggregated by its key would not be reshuffled. Null-safe keys force a
    new shuffle, and give the same result once null keys are dropped from the lookup.
    """
    return null_safe_join(facts, lookup.dropna(subset=list(on)), on, how)


def row_bytes() -> Column:
    """Return a row's JSON size in bytes, which, unlike compressed size, bounds its memory use."""
    return octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits within ``max_bytes``.

    Broadcasting avoids shuffling the other side. Larger inputs use a sort-merge join, which AQE
    can split on skew.
    """
    materialized, size_bytes = materialize_summing(rows, row_bytes())
    return (
        broadcast(materialized)
        if size_bytes <= max_bytes
        else materialized.hint("merge")
    )


def broadcast_cached(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Like :func:`broadcast_if_small` without materializing, for input that is cheap to re-read."""
    return (
        broadcast(rows)
        if _estimate_size_bytes(rows) <= max_bytes
        else rows.hint("merge")
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows.select(zeroifnull(F.sum(row_bytes()))).first()[0]


def unmatched(
    batch: DataFrame,
    known: DataFrame,
    on: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of a cached ``batch`` with no match in ``known`` (a null-safe anti join).

    An anti join cannot broadcast its left side. For a small batch, a broadcast semi join first
    filters ``known`` to the matching keys, so the large table is scanned but not shuffled.
    """
    batch_keys = batch.select(*on)
    if _estimate_size_bytes(batch_keys) <= max_bytes:
        known = null_safe_join(known, broadcast(batch_keys), on, "left_semi")
    return null_safe_join(batch, known, on, "left_anti")
