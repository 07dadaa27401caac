"""Helpers for low-cardinality (categorical) columns."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, from_json, lit

from gearlake.functions.nulls import not_null
from gearlake.functions.text import slug, slug_name

CACHED_LABELS = 1000

# Spark and Parquet cannot handle much wider tables, so jobs that exceed this limit fail fast.
MAX_COLUMNS = 20_000


def column_names(names_df: DataFrame, limit: int = MAX_COLUMNS) -> list[str]:
    """Collect a single-column DataFrame's sorted, distinct non-null values as column names."""
    distinct_names = names_df.dropna().distinct().take(limit + 1)
    if len(distinct_names) > limit:
        raise ValueError(
            f"the data names over {limit} columns, which no table can hold"
        )
    return sorted(name for (name,) in distinct_names)


class TopLabels:
    """Up to ``limit`` of a column's most frequent non-null values, collected before a query.

    ``complete`` is true if they cover every distinct value. Callers must also handle other values.
    """

    def __init__(self, rows: DataFrame, column: str, limit: int = CACHED_LABELS):
        counts = rows.filter(not_null(column)).groupBy(column).count()
        top_rows = counts.orderBy(desc("count"), column).limit(limit + 1).collect()
        self.column = column
        self.common = [row[column] for row in top_rows[:limit]]
        self.complete = len(top_rows) <= limit

    def slugs(self, separator: str = "-") -> dict[str, str]:
        """Map each common label to its slug."""
        return {
            label: slug_name(label).replace("-", separator) for label in self.common
        }

    def slug(self, separator: str = "-") -> Column:
        """Slugify the column, using a map lookup for common labels to avoid per-row regexes."""
        lookup = from_json(lit(json.dumps(self.slugs(separator))), "map<string,string>")
        cached = lookup[col(self.column)]
        return (
            cached if self.complete else coalesce(cached, slug(self.column, separator))
        )
