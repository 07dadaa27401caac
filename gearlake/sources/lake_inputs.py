"""Adapters that expose lake layers as input tables, so any batch job can run against a lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gearlake.columns import LOAD_TIME
from gearlake.operators.joins import broadcast_if_small
from gearlake.operators.ranking import global_rank
from gearlake.sources import layers
from gearlake.sources.lake import Table
from gearlake.sources.workbooks import LAST_ROW


def numbered_attributes(table: Table) -> DataFrame:
    """Read bronze product rows and add a ``row_id`` ordered by workbook and sheet row."""
    df = layers.load(table)
    workbook_ranks = global_rank(df.select("workbook_id").distinct(), ["workbook_id"])
    row_id = col("rank") * LAST_ROW + col("sheet_row")
    return df.join(broadcast_if_small(workbook_ranks), "workbook_id").withColumn(
        "row_id", row_id
    )


def all_records(table: Table) -> DataFrame:
    """Read the bronze vehicle records from all batch loads and micro-batches."""
    return layers.load(table, table.accumulated()).withColumn(
        "received_at", col(LOAD_TIME)
    )


def all_pulls(table: Table) -> DataFrame:
    """Read the bronze vehicle records from all batch loads, where each load is one full pull.

    Tables with streaming appends are rejected: each streamed page has its own timestamp, so it
    would be mistaken for a separate full snapshot.
    """
    if any(version.in_batches for version in table.history()):
        raise ValueError(
            f"a stream has appended to {table.name}, so it does not tell pulls apart"
        )
    return all_records(table)


# Maps each input table to the lake table that backs it and the function that reads it.
LAKE_INPUT_SOURCES = {
    "code_aliases": (layers.BRONZE_ALIAS, layers.load),
    "product_attributes": (layers.BRONZE_PRODUCTS, numbered_attributes),
    "vehicle_feed": (layers.BRONZE_VEHICLES, all_pulls),
    "vehicle_store": (layers.SILVER_VEHICLES, layers.load),
}
