"""Gold to warehouse: a flat Parquet export with normalized column names, exposed as a table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from gearlake.functions.numbers import round_float
from gearlake.operators.headers import (
    convert_columns,
    underscore_column_names,
    with_load_time,
)
from gearlake.plans.gold import (
    FITMENT_COLUMNS,
    ORIGINAL_CODE_COLUMN,
    PRODUCT_COLUMNS,
    SELLER_CODE_COLUMN,
    join_catalog,
    with_audit_columns,
)
from gearlake.plans.products import pivot_products
from gearlake.plans.vehicles import with_id
from gearlake.session import materialize
from gearlake.sources.lake import Lake, Table
from gearlake.sources.layers import GOLD, WAREHOUSE
from gearlake.sources.tables import read_catalog

# Measure columns that are rounded to one decimal place for analysts.
ROUNDED_COLUMNS = [
    "produto_peso_bruto_kg",
    "produto_peso_liquido_kg",
    "produto_numero_de_espirais",
]


def publish(lake: Lake, gold: DataFrame, files: int | None = None) -> Table:
    """Export ``gold``, validate the row count, then point the warehouse table at the export.

    The export is unpartitioned, with one file per task. Set ``files`` if a downstream loader needs
    a specific file count, but note that a single file is written by a single task.
    """
    observation = Observation()

    def validate_row_count(exported: DataFrame) -> dict:
        actual = exported.count()
        expected = observation.get["rows"]
        if actual != expected:
            raise RuntimeError(f"the export has {actual} rows, but gold has {expected}")
        return {"rows": actual}

    rows = underscore_column_names(gold)
    if files is not None:
        rows = rows.repartition(files)
    table = lake.table(WAREHOUSE)
    table.write(rows.observe(observation, count("*").alias("rows")), validate_row_count)
    return table


def round_measures(warehouse: DataFrame) -> DataFrame:
    """Round the measure columns for analysts, raising an error if any is missing."""
    return convert_columns(warehouse, ROUNDED_COLUMNS, round_float)


def to_silver_frames(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Convert the three input tables to their silver schemas without writing to silver."""
    return (
        materialize(with_load_time(pivot_products(attributes))),
        aliases,
        with_id(vehicles),
    )


def publish_gold(data_dir: str, lake: Lake, files: int | None = None) -> Table:
    """Publish the lake's gold table or, if it is missing, gold rows built from ``data_dir``."""
    if lake.table(GOLD).exists():
        return publish(lake, lake.table(GOLD).read(), files)
    pairings = join_catalog(*to_silver_frames(*read_catalog(lake.spark, data_dir)))
    return publish(lake, with_audit_columns(pairings), files)


def get_or_publish_catalog(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> DataFrame:
    """Read the warehouse table, publishing gold first if the table does not exist."""
    table = (lake or Lake.scratch(spark)).table(WAREHOUSE)
    return (table if table.exists() else publish_gold(data_dir, table.lake)).read()


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    files: int | None = None,
) -> DataFrame:
    """Publish gold to the warehouse and read back the product, code and vehicle columns."""
    warehouse = publish_gold(data_dir, lake or Lake.scratch(spark), files).read()
    return warehouse.select(*PRODUCT_COLUMNS, ORIGINAL_CODE_COLUMN, *FITMENT_COLUMNS)


def warehouse_measures_rounded(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Read the warehouse table with weights and coil counts rounded to one decimal."""
    warehouse = get_or_publish_catalog(spark, data_dir, lake)
    return round_measures(warehouse).select(
        SELLER_CODE_COLUMN, ORIGINAL_CODE_COLUMN, *ROUNDED_COLUMNS
    )
