"""Streaming jobs for product attributes and code aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit

from gearlake.columns import CODE, LOAD_TIME, MEASURES, PRODUCT_KEY
from gearlake.functions.nulls import not_null
from gearlake.operators.joins import lookup_join
from gearlake.plans.products import first_readings, extract_measure_readings
from gearlake.session import cached, run_concurrently
from gearlake.sources.lake import Lake
from gearlake.sources.tables import watch_table
from gearlake.streaming.job import StreamJob
from gearlake.streaming.sinks import Reducer, MergeSink, make_reducer

PRODUCT_MEASURES = "silver/product_measures"
PRODUCT_LINKS = "silver/product_links"
SEEN_SELLERS = "state/seen_seller_codes"
SEEN_ALIASES = "state/seen_aliases"


def upsert_wide_products(lake: Lake, attributes: DataFrame) -> StreamJob:
    """Build a job that upserts one wide, typed row per product.

    Each measure is stored with its source ``row_id``, so a late-arriving row with a lower ID
    replaces it.
    """
    product_sink = MergeSink(
        lake.table(PRODUCT_MEASURES), Reducer(PRODUCT_KEY, first_readings)
    )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        product_sink.take(extract_measure_readings(batch_df), batch_key)

    return StreamJob(attributes, product_sink, process_batch)


def _join_aliases_to_sellers(aliases: DataFrame, sellers: DataFrame) -> DataFrame:
    seller_codes = sellers.select("codigo", col("seen_at").alias("sold_at"))
    linked_at = greatest("seen_at", "sold_at").alias("linked_at")
    return lookup_join(aliases, seller_codes, ["codigo"]).select(
        "codigo", CODE, linked_at
    )


def link_products(lake: Lake, attributes: DataFrame, aliases: DataFrame) -> StreamJob:
    """Build a job that links seller codes to manufacturer codes, however late either side arrives.

    A stream-stream join without a watermark would keep every input row in the state store. Instead,
    each side is deduplicated into a state table, and new rows are joined to the other side's table.
    """
    first_seen_reducer = make_reducer(["codigo", CODE], seen_at="min")
    seller_state = MergeSink(lake.table(SEEN_SELLERS), first_seen_reducer)
    alias_state = MergeSink(lake.table(SEEN_ALIASES), first_seen_reducer)
    link_sink = MergeSink(
        lake.table(PRODUCT_LINKS), make_reducer(["codigo", CODE], linked_at="min")
    )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(first_seen_reducer(batch_df)) as deduped:
            new_sellers = deduped.filter(isnull(CODE))
            new_aliases = deduped.filter(isnotnull(CODE))
            run_concurrently(
                lake.spark,
                lambda: seller_state.take(new_sellers, batch_key),
                lambda: alias_state.take(new_aliases, batch_key),
            )
            links = _join_aliases_to_sellers(new_aliases, seller_state.read()).union(
                _join_aliases_to_sellers(alias_state.read(), new_sellers)
            )
            link_sink.take(links, batch_key)

    # Union both inputs into one stream. Product rows are identified by a null manufacturer code.
    combined_stream = (
        aliases.filter(not_null(CODE))
        .select("alias", CODE, LOAD_TIME)
        .union(attributes.select("codigo", lit(None), LOAD_TIME))
        .toDF("codigo", CODE, "seen_at")
        .filter(not_null("codigo"))
    )
    return StreamJob(combined_stream, link_sink, process_batch)


def stream_products_wide(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally update wide, typed product rows as their attribute rows arrive."""
    attributes = watch_table(spark, data_dir, "product_attributes")
    products = upsert_wide_products(lake or Lake.scratch(spark), attributes).catch_up()
    return products.select(*PRODUCT_KEY, *MEASURES)


def stream_product_alias_links(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Link products to manufacturer codes when both arrive as streams, in either order."""
    attributes = watch_table(spark, data_dir, "product_attributes")
    aliases = watch_table(spark, data_dir, "code_aliases")
    return link_products(lake or Lake.scratch(spark), attributes, aliases).catch_up()
