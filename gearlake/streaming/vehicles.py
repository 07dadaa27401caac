"""Streaming jobs over the records of the compatibility service."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, window

from gearlake.columns import CODE, LOAD_TIME, VEHICLE, VEHICLE_YEAR
from gearlake.functions.nulls import not_null
from gearlake.operators.joins import broadcast_cached, lookup_join, unmatched
from gearlake.operators.salting import fanout_join
from gearlake.plans.links import get_distinct_fitments, product_links, get_sold_codes
from gearlake.plans.vehicles import (
    KEYLESS_TABLE,
    is_keyless,
    get_latest_keyed_rows,
    get_keyless_rows,
    latest_per_id,
)
from gearlake.session import cached, materialize, run_concurrently
from gearlake.sources.lake import Lake
from gearlake.sources.layers import SILVER_VEHICLES
from gearlake.sources.tables import read_products, read_table, watch_table
from gearlake.streaming.job import StreamJob
from gearlake.streaming.sinks import AppendSink, Reducer, MergeSink, make_reducer

PRODUCT_VEHICLES = "gold/product_vehicles"
NEW_FITMENTS = "serving/new_fitments"
COVERAGE = "serving/vehicle_coverage"
COUNTED_PARTS = "state/counted_parts"
FEED_HOURS = "serving/feed_hours"

LATENESS_THRESHOLD = timedelta(hours=24)


def upsert_vehicles(lake: Lake, feed_df: DataFrame) -> StreamJob:
    """Upsert the most recently pulled row per id into silver and quarantine rows without an id.

    Existing rows without an id, written by a batch merge, are left unchanged.
    """
    silver_sink = MergeSink(lake.table(SILVER_VEHICLES), Reducer(["id"], latest_per_id))
    quarantine_sink = AppendSink(lake.table(KEYLESS_TABLE))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            lake.spark,
            lambda: silver_sink.take(get_latest_keyed_rows(batch_df), batch_id),
            lambda: quarantine_sink.take(get_keyless_rows(batch_df), batch_id),
        )

    return StreamJob(feed_df, silver_sink, process_batch)


def enrich_records(
    lake: Lake, feed_df: DataFrame, attributes_df: DataFrame, aliases_df: DataFrame
) -> StreamJob:
    """Track when the service last listed each (product, vehicle year) pair."""
    links_df = materialize(product_links(attributes_df, aliases_df, "categoria"))
    fitment_cols = [CODE, *VEHICLE_YEAR]
    sink = MergeSink(
        lake.table(PRODUCT_VEHICLES),
        make_reducer(["codigo", "categoria", *fitment_cols], last_listed="max"),
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            make_reducer(fitment_cols, last_listed="max")(batch_df)
        ) as fitments_df:
            matched_df = links_df.join(
                broadcast_cached(fitments_df.select(CODE).distinct()), CODE, "left_semi"
            )
            sink.take(fanout_join(matched_df, fitments_df, [CODE]), batch_id)

    valid_df = feed_df.filter(not_null(CODE, "complemento"))
    stream_df = valid_df.select(*fitment_cols, col(LOAD_TIME).alias("last_listed"))
    return StreamJob(stream_df, sink, process_batch)


def append_new_fitments(
    lake: Lake, feed_df: DataFrame, vehicles_df: DataFrame
) -> StreamJob:
    """Append the first occurrence of each (code, make, model, year) not in ``vehicles_df``."""
    fitment_cols = [CODE, *VEHICLE_YEAR]
    existing_df = materialize(get_distinct_fitments(vehicles_df, *VEHICLE_YEAR))
    sink = AppendSink(lake.table(NEW_FITMENTS))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        seen_df = existing_df.union(sink.read()) if sink.table.exists() else existing_df
        with cached(batch_df.distinct()) as fitments_df:
            sink.take(unmatched(fitments_df, seen_df, fitment_cols), batch_id)

    return StreamJob(
        feed_df.select(*fitment_cols).filter(not_null(*fitment_cols)),
        sink,
        process_batch,
    )


def count_coverage(
    lake: Lake, feed_df: DataFrame, sold_codes_df: DataFrame
) -> StreamJob:
    """Maintain an exact distinct count of sold codes per vehicle.

    A state table tracks the (code, vehicle) pairs already counted. It is written last, so a
    replayed batch identifies the same new pairs as the original attempt.
    """
    pair_cols = [CODE, *VEHICLE]
    sold_codes_df = materialize(sold_codes_df)
    state_sink = AppendSink(lake.table(COUNTED_PARTS))
    coverage_sink = MergeSink(
        lake.table(COVERAGE),
        make_reducer(VEHICLE, qtd_produtos="sum", last_received="max"),
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        pairs_df = make_reducer(pair_cols, last_received="max")(batch_df)
        with cached(lookup_join(pairs_df, sold_codes_df, [CODE])) as matched_df:
            new_df = (
                unmatched(matched_df, state_sink.read(), pair_cols)
                if state_sink.table.exists()
                else matched_df
            )
            increments_df = new_df.selectExpr("*", "1L AS qtd_produtos").union(
                matched_df.selectExpr("*", "0L")
            )
            coverage_sink.take(increments_df.drop(CODE), batch_id)
            state_sink.take(new_df.select(*pair_cols), batch_id)

    valid_df = feed_df.filter(not_null(CODE, "marca", "complemento"))
    stream_df = valid_df.select(*pair_cols, col("received_at").alias("last_received"))
    return StreamJob(stream_df, coverage_sink, process_batch)


def monitor_feed(
    lake: Lake, feed_df: DataFrame, late_after: timedelta = LATENESS_THRESHOLD
) -> StreamJob:
    """Maintain counts of total, keyless and late records per UTC hour of arrival.

    The state store holds one small row per hour, so no watermark is needed. Spark emits running
    totals, and the table keeps the maximum of each.
    """
    delay_micros = unix_micros("received_at") - unix_micros(LOAD_TIME)
    hourly_df = feed_df.groupBy(
        window("received_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        count("*").alias("records"),
        count_if(is_keyless()).alias("keyless"),
        count_if(delay_micros > late_after // timedelta(microseconds=1)).alias("late"),
        F.min(LOAD_TIME).alias("oldest_pull"),
    )
    reducer = make_reducer(
        ["hour_start"], records="max", keyless="max", late="max", oldest_pull="min"
    )
    sink = MergeSink(lake.table(FEED_HOURS), reducer)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Spark commits state only if the batch is evaluated, so force it even if the sink skips it.
        with cached(batch_df) as cached_df:
            cached_df.count()
            sink.take(cached_df, batch_id)

    return StreamJob(hourly_df, sink, process_batch)


def stream_vehicles_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the feed into the silver vehicle table. Late rows never overwrite newer ones."""
    feed_df = watch_table(spark, data_dir, "vehicle_feed")
    return upsert_vehicles(lake or Lake.scratch(spark), feed_df).catch_up()


def stream_gold_enrich(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Enrich incoming records with products and upsert them into the product-to-vehicle table."""
    feed_df = watch_table(spark, data_dir, "vehicle_feed")
    attributes_df, aliases_df = read_products(spark, data_dir)
    return enrich_records(
        lake or Lake.scratch(spark), feed_df, attributes_df, aliases_df
    ).catch_up()


def stream_new_fitments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Emit each fitment missing from silver exactly once, deduplicating across pulls."""
    feed_df = watch_table(spark, data_dir, "vehicle_feed")
    vehicles_df = read_table(spark, data_dir, "vehicle_store")
    return append_new_fitments(
        lake or Lake.scratch(spark), feed_df, vehicles_df
    ).catch_up()


def stream_vehicle_coverage(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain a running count of available parts per vehicle as records arrive."""
    feed_df = watch_table(spark, data_dir, "vehicle_feed")
    sold_codes_df = get_sold_codes(*read_products(spark, data_dir))
    return count_coverage(
        lake or Lake.scratch(spark), feed_df, sold_codes_df
    ).catch_up()


def stream_feed_hourly(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> DataFrame:
    """Monitor the feed by hour of arrival: volume, records without a key, and late records."""
    feed_df = watch_table(spark, data_dir, "vehicle_feed")
    return monitor_feed(lake or Lake.scratch(spark), feed_df, late_after).catch_up()
