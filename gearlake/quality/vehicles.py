"""Data quality checks for the vehicle feed and the silver vehicle table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    length,
    lit,
    size,
    when,
    xxhash64,
)

from gearlake.columns import (
    CODE,
    FITMENT_KEY,
    LOAD_TIME,
    PLAUSIBLE_YEARS,
    VEHICLE,
    VEHICLE_FIELDS,
)
from gearlake.functions.keys import hash_key, concat_key_fields
from gearlake.functions.nulls import not_null
from gearlake.functions.text import is_blank, words
from gearlake.operators.joins import lookup_join
from gearlake.operators.merge import INCOMING
from gearlake.operators.partitioning import CLUSTER_COLUMN
from gearlake.operators.ranking import weighted_mode
from gearlake.plans.vehicles import is_keyless, transform_clustered_trims
from gearlake.session import materialize, run_concurrently
from gearlake.sources.lake import Lake, Table
from gearlake.sources.layers import load, store
from gearlake.sources.tables import read_table

VALIDATED_TABLE = "silver/validated_vehicles"
INVALID_TABLE = "quarantine/invalid_vehicles"


def failed_columns(years: Sequence[int] = PLAUSIBLE_YEARS) -> Column:
    """Return a sorted array naming the key columns that are null, blank or out of range."""
    failures = {name: is_blank(name) for name in (CODE, "complemento", *VEHICLE)}
    failures["ano"] = isnull("ano") | ~col("ano").between(*years)
    return array_compact(
        array(*[when(failures[name], name) for name in sorted(failures)])
    )


def validate_records(
    lake: Lake, records: DataFrame, years: Sequence[int] = PLAUSIBLE_YEARS
) -> list[Table]:
    """Split bronze records into validated and quarantine tables, and return both tables."""
    reasons = failed_columns(years).alias("failed_columns")
    checked = records.select(*VEHICLE_FIELDS, LOAD_TIME, reasons)
    is_valid = size("failed_columns") == 0
    return run_concurrently(
        lake.spark,
        lambda: store(
            lake.table(VALIDATED_TABLE), checked.filter(is_valid).drop("failed_columns")
        ),
        lambda: store(lake.table(INVALID_TABLE), checked.filter(~is_valid)),
    )


def profile_pulls(feed: DataFrame) -> DataFrame:
    """Count null, blank, padded and distinct values for each feed batch and column.

    Values are pre-aggregated so that the rules run once per distinct value.
    """
    string_feed = feed.withColumn("ano", col("ano").cast("string"))
    values = string_feed.unpivot(LOAD_TIME, VEHICLE_FIELDS, "column_name", "value")
    rules = {
        "row_count": "true",
        "null_count": "value IS NULL",
        "blank_count": "trim(value) = ''",
        "padded_count": "trim(value) NOT IN ('', value)",
    }
    return (
        values.groupBy(*values.columns)
        .count()
        .groupBy(LOAD_TIME, "column_name")
        .agg(
            *[
                expr(f"sum(if({rule}, count, 0)) AS {name}")
                for name, rule in rules.items()
            ],
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )


def find_source_conflicts(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Find IDs duplicated within a feed batch and report their effect on a strict merge."""

    def find_duplicates(trims: DataFrame) -> DataFrame:
        target_count = F.sum(when(~col(INCOMING), col("source_rows")))
        return (
            trims.groupBy(CLUSTER_COLUMN, "text", INCOMING, LOAD_TIME)
            .agg(
                count("*").alias("source_rows"),
                count_distinct("fabricante").alias("makers"),
            )
            .filter(f"source_rows > 1 OR NOT {INCOMING}")
            .withColumn(
                "count", target_count.over(Window.partitionBy(CLUSTER_COLUMN, "text"))
            )
            .filter(INCOMING)
        )

    target_keys = target.withColumns({"fabricante": lit(None), LOAD_TIME: lit(None)})
    return transform_clustered_trims(target_keys, feed, find_duplicates).selectExpr(
        LOAD_TIME,
        "sha2(text, 256) AS id",
        "source_rows",
        "makers",
        "nvl(count, 0) AS target_rows",
        "if(count > 0, 'ambiguous_update', 'duplicate_insert') AS effect",
    )


def find_key_collisions(fitments: DataFrame) -> DataFrame:
    """Find distinct fitments whose key fields concatenate to the same string and so share an ID."""
    # Duplicates are aggregated first, so a window partition holds only the few colliding keys.
    # The hash is only there to speed up the sort, since most keys share a prefix.
    key_window = Window.partitionBy(
        xxhash64(concat_key_fields(FITMENT_KEY)), concat_key_fields(FITMENT_KEY)
    )
    return (
        fitments.filter(~is_keyless())
        .groupBy(*FITMENT_KEY)
        .agg(count("*").alias("row_count"))
        .withColumn("combinations", count("*").over(key_window))
        .filter("combinations > 1")
        .select(
            hash_key(FITMENT_KEY).alias("id"), *FITMENT_KEY, "combinations", "row_count"
        )
    )


def build_standard_name_mapping(vehicles: DataFrame) -> DataFrame:
    """Map each make and model spelling to the most frequent spelling with the same slug."""
    spellings = materialize(
        vehicles.filter(not_null(*VEHICLE))
        .groupBy(*VEHICLE)
        .agg(count("*").alias("row_count"))
        .withColumns({f"{name}_slug": array_join(words(name), "-") for name in VEHICLE})
    )
    mapping = spellings
    for name, keys in (
        ("marca", ["marca_slug"]),
        ("modelo", ["marca_slug", "modelo_slug"]),
    ):
        standard = weighted_mode(spellings, keys, name, weight="row_count")
        mapping = lookup_join(
            mapping, standard.withColumnRenamed(name, f"standard_{name}"), keys
        )
    return mapping.select(*VEHICLE, "standard_marca", "standard_modelo", "row_count")


def fitment_validation(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    years: Sequence[int] = PLAUSIBLE_YEARS,
) -> DataFrame:
    """Validate the feed and return records quarantined for a missing field or out-of-range year."""
    feed = read_table(spark, data_dir, "vehicle_feed")
    _, quarantine_table = validate_records(lake or Lake.scratch(spark), feed, years)
    return load(quarantine_table)


def vehicle_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each feed batch to detect incomplete or corrupt loads."""
    return profile_pulls(read_table(spark, data_dir, "vehicle_feed"))


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that would cause a strict upsert of a feed batch to fail or insert duplicates."""
    feed = read_table(spark, data_dir, "vehicle_feed")
    return find_source_conflicts(feed, read_table(spark, data_dir, "vehicle_store"))


def vehicle_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct fitments that share an ID in the silver vehicle table."""
    return find_key_collisions(read_table(spark, data_dir, "vehicle_store"))


def vehicle_name_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a make and model to a standard one."""
    return build_standard_name_mapping(read_table(spark, data_dir, "vehicle_store"))
