"""Derive validity periods (SCD Type 2) and a change feed from the service's full snapshots.

Each snapshot (``pull``) mostly repeats the previous one, so each record is first aggregated into a
bitmask of the snapshots that contain it. Only the positions where a bit flips are then processed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    col,
    desc_nulls_last,
    expr,
    lead,
    row_number,
    when,
    zeroifnull,
)

from gearlake.columns import CODE, LOAD_TIME, VEHICLE_FIELDS, VEHICLE_YEAR
from gearlake.operators.joins import broadcast_if_small
from gearlake.plans.vehicles import split_trims
from gearlake.sources.lake import Lake
from gearlake.sources.layers import load, store
from gearlake.sources.tables import read_table

FITMENT_HISTORY_KEY = [CODE, *VEHICLE_YEAR, "complemento"]
HISTORY_TABLE = "silver/fitment_history"

# Snapshots per bitmask, leaving a spare bit for the left shift. Later snapshots get new rows.
PULLS_PER_MASK = 62


def build_pull_index(feed: DataFrame) -> DataFrame:
    """Return one row per snapshot, with a zero-based ``pull`` index ordered by load time."""
    snapshot_number = row_number().over(Window.orderBy(LOAD_TIME)) - 1
    return feed.select(LOAD_TIME).distinct().withColumn("pull", snapshot_number)


def _build_manufacturer_masks(feed: DataFrame, snapshot_index: DataFrame) -> DataFrame:
    """Build a snapshot bitmask per fitment and manufacturer, with bit 0 at ``first_pull``.

    If a snapshot lists several manufacturers, the greatest value takes precedence, so a fitment's
    masks never overlap.
    """
    bit_offset = f"pull % {PULLS_PER_MASK}"
    records = (
        feed.join(snapshot_index, LOAD_TIME)
        .groupBy(*VEHICLE_FIELDS, expr(f"pull - {bit_offset}").alias("first_pull"))
        .agg(expr(f"bit_or(shiftleft(1L, {bit_offset}))").alias("mask"))
    )
    window = Window.partitionBy(*FITMENT_HISTORY_KEY, "first_pull").orderBy(
        desc_nulls_last("fabricante")
    )
    preceding_mask = bit_or("mask").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        split_trims(records)
        .repartition(*FITMENT_HISTORY_KEY)
        .withColumn(
            "mask", col("mask").bitwiseAND(bitwise_not(zeroifnull(preceding_mask)))
        )
    )


def _detect_transitions(feed: DataFrame) -> DataFrame:
    """Return a row per fitment and snapshot where it is added, removed or changes manufacturer."""
    snapshot_index = broadcast_if_small(build_pull_index(feed))
    bit_flips = (
        _build_manufacturer_masks(feed, snapshot_index)
        .selectExpr("*", "explode(sequence(0, length(bin(mask)))) AS bit")
        .filter("getbit(mask ^ shiftleft(mask, 1), bit) = 1")
        .selectExpr("*", "first_pull + bit AS pull", "getbit(mask, bit) = 1 AS starts")
    )
    is_start = col("starts")
    manufacturer = col("fabricante")
    return (
        bit_flips.join(snapshot_index, "pull")
        .groupBy(*FITMENT_HISTORY_KEY, "pull", LOAD_TIME)
        .agg(
            bool_or(~is_start).alias("was_listed"),
            bool_or(is_start).alias("is_listed"),
            F.max(when(~is_start, manufacturer)).alias("old_fabricante"),
            F.max(when(is_start, manufacturer)).alias("new_fabricante"),
        )
        # Drop false transitions at the boundary between consecutive masks of one manufacturer.
        .filter("NOT (was_listed AND is_listed AND old_fabricante <=> new_fabricante)")
    )


def detect_pull_changes(feed: DataFrame) -> DataFrame:
    """Return fitments ``added``, ``removed`` or with a ``changed`` manufacturer between snapshots.

    Each change carries the load time of the later snapshot.
    """
    change_type = when(~col("was_listed"), "added").when(~col("is_listed"), "removed")
    return (
        _detect_transitions(feed)
        .filter("pull > 0")
        .withColumn("change", change_type.otherwise("changed"))
        .select(
            LOAD_TIME,
            *FITMENT_HISTORY_KEY,
            "change",
            "old_fabricante",
            "new_fabricante",
        )
    )


def build_validity_periods(feed: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots with the same fitment and manufacturer.

    ``valid_to`` is the load time of the first snapshot after the run, or null for current rows.
    """
    next_change_time = lead(LOAD_TIME).over(
        Window.partitionBy(*FITMENT_HISTORY_KEY).orderBy("pull")
    )
    return (
        _detect_transitions(feed)
        .withColumn("valid_to", next_change_time)
        .filter("is_listed")
        .withColumnsRenamed({"new_fabricante": "fabricante", LOAD_TIME: "valid_from"})
        .select(*FITMENT_HISTORY_KEY, "fabricante", "valid_from", "valid_to")
    )


def vehicle_pull_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed from the service's full snapshots."""
    return detect_pull_changes(read_table(spark, data_dir, "vehicle_feed"))


def fitment_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Store and return the validity periods for each fitment and manufacturer."""
    periods = build_validity_periods(read_table(spark, data_dir, "vehicle_feed"))
    return load(store((lake or Lake.scratch(spark)).table(HISTORY_TABLE), periods))
