"""Register Parquet directories as external tables, so catalog changes never modify data files."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

# The partition column for tables written by appending batches.
BATCH_COLUMN = "load_batch"

# The comment that identifies views created by this module. Only these views may be replaced.
_VIEW_MARKER = "A gearlake table with computed columns"


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
    )


def register_folder(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a directory as the external table ``name``.

    An unpartitioned table with an unchanged schema is altered in place, so it stays queryable.
    """
    if not partition_by and _has_schema(spark, name, schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
        return
    _create_external_table(spark, name, schema, location, partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(name)


def register_view(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    computed: Mapping[str, str],
) -> None:
    """Register a view over a directory, adding columns from the ``computed`` SQL expressions."""
    if _get_table_type(spark, name) == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    columns = [
        f"{computed.get(c, _quote_identifier(c))} AS {_quote_identifier(c)}"
        for c in schema.names
    ]
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_literal(_VIEW_MARKER)}"
        f" AS SELECT {', '.join(columns)} FROM parquet.{_quote_identifier(location)}"
    )


def register_batches(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    batches: Mapping[str, str],
) -> None:
    """Register a table with one partition per batch. ``batches`` maps names to directories."""
    schema = StructType(list(schema)).add(BATCH_COLUMN, StringType())
    if not _has_schema(spark, name, schema):
        _create_external_table(spark, name, schema, location, [BATCH_COLUMN])
    partitions = spark.sql(f"SHOW PARTITIONS {name}").collect()
    registered = {
        unquote(row.partition.removeprefix(f"{BATCH_COLUMN}=")) for row in partitions
    }
    if new_batches := batches.keys() - registered:
        clauses = [
            f"{_partition_spec(batch)} LOCATION {_quote_literal(batches[batch])}"
            for batch in new_batches
        ]
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")
    if stale_batches := registered - batches.keys():
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(_partition_spec, stale_batches))}"
        )


def _partition_spec(batch: str) -> str:
    return f"PARTITION ({BATCH_COLUMN} = {_quote_literal(batch)})"


def _has_schema(spark: SparkSession, name: str, schema: StructType) -> bool:
    is_table = _get_table_type(spark, name) == "TABLE"
    return is_table and spark.table(name).schema.simpleString() == schema.simpleString()


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return ``TABLE`` for an external table, ``VIEW`` for a gearlake view, or None if absent.

    Raise for anything else, since dropping a managed table would delete its data.
    """
    if not spark.catalog.tableExists(name):
        return None
    table = spark.catalog.getTable(name)
    if (table.tableType, table.description) == ("VIEW", _VIEW_MARKER):
        return "VIEW"
    if table.tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    return "TABLE"


def _create_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str],
) -> None:
    if table_type := _get_table_type(spark, name):
        spark.sql(f"DROP {table_type} {name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()})"
        f" USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
    )


def _quote_identifier(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
