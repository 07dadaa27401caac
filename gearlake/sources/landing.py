"""Readers for raw files in the landing zone.

With ``watch``, a directory is read as a stream of its existing files and any that arrive later.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from gearlake.sources.tables import create_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Matches a line that ends inside a quoted field.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+$'


def _files(spark: SparkSession, folder: str, pattern: str, watch: bool) -> DataFrame:
    """Read one row per file. ``file_id`` is a hash of the path, so it is stable across runs."""
    reader = (
        (create_file_stream_reader(spark) if watch else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True).select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").alias("landed_at"),
        "content",
    )


def _read_text_files(
    spark: SparkSession, folder: str, pattern: str, watch: bool
) -> DataFrame:
    text = make_valid_utf8(col("content").cast("string"))
    return _files(spark, folder, pattern, watch).withColumn("content", text)


def alias_files(spark: SparkSession, folder: str, watch: bool = False) -> DataFrame:
    """Read the ``*.csv`` files under ``folder`` with the ``alias_files`` schema."""
    return _read_text_files(spark, folder, "*.csv", watch)


def product_workbooks(
    spark: SparkSession, folder: str, watch: bool = False
) -> DataFrame:
    """Read the ``*.xlsx`` files under ``folder`` with the ``product_workbooks`` schema."""
    return _files(spark, folder, "*.xlsx", watch).withColumnRenamed(
        "file_id", "workbook_id"
    )


def api_responses(spark: SparkSession, folder: str, watch: bool = False) -> DataFrame:
    """Read the ``*.json`` pages under ``folder`` with the ``api_responses`` schema."""
    return _read_text_files(spark, folder, "*.json", watch).selectExpr(
        "file_id AS response_id",
        "landed_at AS fetched_at",
        "CAST(NULL AS INT) AS http_status",
        "content AS body",
    )


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV export with all columns as strings. Spark splits large files across tasks.

    A split could fall on a newline inside a quoted field, so multiline records are rejected unless
    ``multi_line`` is set, which reads each file in a single task. All files must have the same
    header; a mismatch fails the job instead of misaligning columns.
    """
    unclosed_lines = spark.read.text(path).filter(
        col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    if not multi_line and (line := unclosed_lines.first()):
        raise ValueError(f"a quoted field goes on after the line {line.value[:80]!r}")
    return spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, multiLine=multi_line
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON Lines export. Spark splits large files; a malformed line fails the job."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
