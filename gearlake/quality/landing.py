"""Pre-ingestion data quality checks for the landing zone."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, sha2, unhex

from gearlake.operators.joins import lookup_join
from gearlake.operators.partitioning import rebalance_scan
from gearlake.plans.bronze import LANDING_SOURCES, LandingSource
from gearlake.session import materialize
from gearlake.sources.lake import Lake
from gearlake.sources.layers import store
from gearlake.sources.responses import extract_json_fields
from gearlake.sources.tables import read_table

UNUSABLE_FILES = "quarantine/landing_files"


def _summarize_files(landing_source: LandingSource, files: DataFrame) -> DataFrame:
    """Compute each file's content hash, parse status and record count in a single pass."""
    hashed_files = rebalance_scan(files).select(
        lit(landing_source.source).alias("source"),
        col(landing_source.file_id).alias("file_id"),
        unhex(sha2(landing_source.content, 256)).alias("digest"),
        landing_source.content,
    )
    return (
        landing_source.parse(hashed_files)
        .groupBy("source", "file_id", "digest", "status")
        .agg(expr("count(position) FILTER (WHERE status = 'ok')").alias("records"))
    )


def audit_files(lake: Lake, inputs: list[tuple[LandingSource, DataFrame]]) -> DataFrame:
    """Report each file's status, record count and, for duplicates, the earliest identical file.

    Files that cannot be loaded are also recorded in a quarantine table.
    """
    files = materialize(
        reduce(DataFrame.union, [_summarize_files(*pair) for pair in inputs])
    )
    invalid_files = files.filter("status <> 'ok'").select("source", "file_id", "status")
    store(lake.table(UNUSABLE_FILES), invalid_files)
    originals = files.groupBy("source", "digest").agg(
        F.min("file_id").alias("original")
    )
    return lookup_join(files, originals, ["source", "digest"], "left").selectExpr(
        "source",
        "file_id",
        "status",
        "records",
        "nullif(original, file_id) AS duplicate_of",
    )


def profile_schema_drift(responses: DataFrame) -> DataFrame:
    """Report occurrence counts and first and last seen times for each field and JSON type."""
    fields = extract_json_fields(rebalance_scan(responses))
    return fields.groupBy("field", "json_type").agg(
        count("*").alias("records"),
        count_distinct("response_id").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def landing_file_audit(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Audit landing files for validity, record counts and duplicates."""
    inputs = [
        (source, read_table(spark, data_dir, source.source))
        for source in LANDING_SOURCES
    ]
    return audit_files(lake or Lake.scratch(spark), inputs)


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types returned by the compatibility API over time."""
    return profile_schema_drift(read_table(spark, data_dir, "api_responses"))
