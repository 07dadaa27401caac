"""Streaming ingestion of service responses, product workbooks and alias files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gearlake.columns import ALIAS_FIELDS, LOAD_TIME
from gearlake.operators.partitioning import rebalance_scan
from gearlake.plans.bronze import ALIAS_FILES, RESPONSES, WORKBOOKS, LandingSource
from gearlake.session import cached
from gearlake.sources.lake import Lake
from gearlake.sources.tables import watch_table
from gearlake.streaming.job import StreamJob
from gearlake.streaming.sinks import AppendSink, MergeSink, make_reducer

ALIAS_LINKS = "silver/alias_links"


def _ingest_stream(
    source: LandingSource,
    files: DataFrame,
    sink: AppendSink | MergeSink,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that parses each micro-batch once and writes to the sink and the quarantine."""
    quarantine_sink = AppendSink(source.quarantine(sink.table.lake))

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(source.parse(rebalance_scan(batch_df))) as parsed:
            quarantine_sink.take(source.rejected(parsed), batch_key)
            sink.take(
                transform(source.accepted(parsed, col(source.arrival))), batch_key
            )

    return StreamJob(files, sink, process_batch)


def append_to_bronze(lake: Lake, source: LandingSource, files: DataFrame) -> StreamJob:
    """Build a job that appends each file's records to bronze, using arrival time as load time."""
    return _ingest_stream(source, files, AppendSink(lake.table(source.table)))


def collect_alias_links(lake: Lake, files: DataFrame) -> StreamJob:
    """Build a job that upserts distinct (code, alias) pairs with their earliest arrival time."""

    def extract_links(df: DataFrame) -> DataFrame:
        return df.select(
            *ALIAS_FIELDS, col(LOAD_TIME).alias("first_landed_at")
        ).dropna()

    sink = MergeSink(
        lake.table(ALIAS_LINKS), make_reducer(ALIAS_FIELDS, first_landed_at="min")
    )
    return _ingest_stream(ALIAS_FILES, files, sink, extract_links)


def stream_api_to_bronze(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Append each incoming service response to the bronze vehicle table exactly once."""
    responses = watch_table(spark, data_dir, "api_responses")
    return append_to_bronze(
        lake or Lake.scratch(spark), RESPONSES, responses
    ).catch_up()


def stream_workbooks_to_bronze(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Append each incoming workbook to the bronze product table exactly once."""
    workbooks = watch_table(spark, data_dir, "product_workbooks")
    return append_to_bronze(
        lake or Lake.scratch(spark), WORKBOOKS, workbooks
    ).catch_up()


def stream_alias_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert alias links from incoming files, deduplicating links that are sent more than once."""
    files = watch_table(spark, data_dir, "alias_files")
    return collect_alias_links(lake or Lake.scratch(spark), files).catch_up()
