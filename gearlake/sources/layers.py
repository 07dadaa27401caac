"""Lake table names and column naming conventions.

Bronze, silver and gold store column names as hyphenated slugs (``codigo-fabricante``). Code and
the warehouse use underscores, which need no quoting.
"""

from pyspark.sql import DataFrame

from gearlake.operators.headers import hyphenate_column_names, underscore_column_names
from gearlake.sources.lake import CommitMetadata, Table, TableVersion

BRONZE_ALIAS = "bronze/alias"
BRONZE_PRODUCTS = "bronze/products"
BRONZE_VEHICLES = "bronze/vehicles"
SILVER_ALIAS = "silver/alias"
SILVER_PRODUCTS = "silver/products"
SILVER_VEHICLES = "silver/vehicles"
GOLD = "gold/catalog"
WAREHOUSE = "warehouse/catalog"


def load(table: Table, version: TableVersion | None = None) -> DataFrame:
    """Read a layer table, converting hyphens in column names to underscores."""
    return underscore_column_names(table.read(version))


def store(table: Table, df: DataFrame, metadata: CommitMetadata = None) -> Table:
    """Overwrite a layer table with ``df``, converting underscores in column names to hyphens."""
    table.write(hyphenate_column_names(df), metadata)
    return table
