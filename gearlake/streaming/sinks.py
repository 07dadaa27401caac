"""Exactly-once sinks that write streaming micro-batches to lake tables.

The batch ID is committed atomically with the data. Spark replays only the last batch after a
restart, so a sink skips a batch whose ID matches the table's latest commit.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gearlake.operators.headers import hyphenate_column_names
from gearlake.operators.joins import broadcast_cached, null_safe_join
from gearlake.session import cached
from gearlake.sources.lake import Table
from gearlake.sources.layers import load, store


@dataclass(frozen=True)
class Reducer:
    """An aggregation to one row per ``key``. It must be independent of batching and row order."""

    key: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.reduce(rows)


def _get_last_batch(table: Table) -> str | None:
    return table.latest().note.get("batch") if table.exists() else None


class AppendSink:
    """Appends each batch to a table without rewriting existing data."""

    def __init__(self, table: Table):
        self.table = table

    def take(self, rows: DataFrame, batch_id: str) -> None:
        """Append a batch, unless it has already been committed."""
        if batch_id != _get_last_batch(self.table):
            self.table.append(hyphenate_column_names(rows), {"batch": batch_id})

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return load(self.table)


class MergeSink:
    """Upserts each batch into a table, where readers see it as soon as it commits.

    The table holds all streaming state, so no watermark is needed and late rows are never dropped.
    Only the keys present in a batch are re-aggregated. All other rows are copied to the new version
    unchanged, without a shuffle if the batch's key set is small enough to broadcast.
    """

    def __init__(self, table: Table, reducer: Reducer):
        self.table = table
        self.combine = reducer

    def take(self, rows: DataFrame, batch_id: str) -> None:
        """Merge a batch into the table, unless it has already been committed."""
        if not self.table.exists():
            store(self.table, self.combine(rows), {"batch": batch_id})
        elif batch_id != _get_last_batch(self.table):
            with cached(self.combine(rows)) as updates_df:
                store(self.table, self._merged(updates_df), {"batch": batch_id})

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return load(self.table)

    def _merged(self, updates_df: DataFrame) -> DataFrame:
        target_df = self.read()
        key_cols = self.combine.key
        if set(target_df.columns) != set(updates_df.columns):
            raise ValueError(
                f"{self.table.name} does not have the columns {updates_df.columns}"
            )
        keys_df = broadcast_cached(updates_df.select(*key_cols))
        affected_df = null_safe_join(
            target_df, keys_df, key_cols, "left_semi"
        ).unionByName(updates_df)
        return null_safe_join(target_df, keys_df, key_cols, "left_anti").unionByName(
            self.combine(affected_df)
        )


def make_reducer(key_cols: Sequence[str], **aggregates: str) -> Reducer:
    """Build a reducer that aggregates each named column with ``min``, ``max`` or ``sum``."""
    agg_exprs = [
        expr(f"{agg_func}({name})").alias(name) for name, agg_func in aggregates.items()
    ]
    return Reducer(key_cols, lambda rows: rows.groupBy(*key_cols).agg(*agg_exprs))
