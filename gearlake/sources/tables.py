"""Batch and streaming readers for the Parquet input tables, all with explicit schemas."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gearlake.sources.filesystem import Location
from gearlake.sources.lake import Lake, Table
from gearlake.sources.lake_inputs import LAKE_INPUT_SOURCES, all_records

_VEHICLE_RECORD_SCHEMA = (
    "codigo_fabricante string, fabricante string, marca string, modelo string, ano int,"
    " complemento string, dt_insert timestamp"
)

SCHEMAS = {
    "alias_files": "file_id bigint, file_name string, landed_at timestamp, content string",
    "product_workbooks": (
        "workbook_id bigint, file_name string, landed_at timestamp, content binary"
    ),
    "api_responses": "response_id bigint, fetched_at timestamp, http_status int, body string",
    "code_aliases": "codigo_fabricante string, alias string, dt_insert timestamp",
    "product_attributes": (
        "row_id bigint, nome_sku string, fabricante string, codigo string, composicao string,"
        " categoria string, nome_atributo string, valor_atributo string, dt_insert timestamp"
    ),
    "vehicle_feed": f"{_VEHICLE_RECORD_SCHEMA}, received_at timestamp",
    "vehicle_store": _VEHICLE_RECORD_SCHEMA,
}

# Approximate maximum input size of a streaming micro-batch.
BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or the equivalent table if ``data_dir`` is a lake."""
    return _read(spark, data_dir, name, None)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vehicle feed, including streamed pages, for jobs that do not need full snapshots."""
    return _read(spark, data_dir, "vehicle_feed", all_records)


def _read(
    spark: SparkSession,
    data_dir: str,
    name: str,
    lake_reader: Callable[[Table], DataFrame] | None,
) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    if name in LAKE_INPUT_SOURCES and not Location(spark, path).exists():
        lake_table_name, default_reader = LAKE_INPUT_SOURCES[name]
        table = Lake(spark, data_dir).table(lake_table_name)
        if table.exists():
            return (lake_reader or default_reader)(table).to(
                StructType.fromDDL(SCHEMAS[name])
            )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes each file once, in micro-batches of bounded size."""
    # By default Spark skips files more than a week older than the newest one it has seen.
    return spark.readStream.options(maxBytesPerTrigger=BATCH_BYTES, maxFileAge="36500d")


def watch_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing files and any that arrive later."""
    path = f"{data_dir}/{name}.parquet"
    if Location(spark, path).is_file():
        # File streams accept only directories and globs, so use a glob matching just this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return create_file_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)


def read_products(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the seller's product attributes and code aliases."""
    attributes = read_table(spark, data_dir, "product_attributes")
    return attributes, read_table(spark, data_dir, "code_aliases")


def read_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the inputs to the catalog join: product attributes, code aliases and vehicles."""
    return *read_products(spark, data_dir), read_table(spark, data_dir, "vehicle_store")
