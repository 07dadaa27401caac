"""Bronze to silver for the cross-reference between seller codes and manufacturer codes."""

from pyspark.sql import DataFrame, SparkSession

from gearlake.operators.headers import slug_headers
from gearlake.sources.lake import Lake, Table
from gearlake.sources.layers import SILVER_ALIAS, load
from gearlake.sources.tables import read_table


def refresh_aliases(lake: Lake, bronze: DataFrame) -> Table:
    """Overwrite the silver table and its schema from bronze, preserving values and load times."""
    table = lake.table(SILVER_ALIAS)
    table.write(slug_headers(bronze))
    return table


def silver_alias_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Promote the bronze alias table to silver and return the stored rows."""
    bronze = read_table(spark, data_dir, "code_aliases")
    return load(refresh_aliases(lake or Lake.scratch(spark), bronze))
