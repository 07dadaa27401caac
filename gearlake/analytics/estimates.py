"""Low-cost approximate aggregates for dashboards, computed from mergeable per-task sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from gearlake.columns import CODE, FITMENT_KEY, LOAD_TIME, VEHICLE
from gearlake.functions.nulls import not_null
from gearlake.operators.joins import lookup_join
from gearlake.operators.reshape import explode_delimited
from gearlake.plans.links import get_sold_codes
from gearlake.plans.products import measure_values, product_measures
from gearlake.plans.vehicles import is_keyless
from gearlake.session import materialize_summing
from gearlake.sources.lake import Lake, Table
from gearlake.sources.tables import read_catalog, read_table

SKETCHES_TABLE = "serving/pull_sketches"
PERCENTILES = (5, 25, 50, 75, 95)

# HyperLogLog sketches of 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

# At eight bytes per hash, this many codes take 32 MB.
MAX_BROADCAST_CODES = 4_000_000

# A percentile's rank error is at most the number of values divided by this accuracy.
RANK_ACCURACY = 2000


def estimate_codes_per_vehicle(
    sold_codes: DataFrame,
    vehicles: DataFrame,
    max_broadcast_codes: int = MAX_BROADCAST_CODES,
) -> DataFrame:
    """Estimate the distinct count of ``sold_codes`` per make and model.

    Up to ``max_broadcast_codes``, the code hashes are broadcast and only sketches are shuffled.
    Above that, vehicle rows are deduplicated before the shuffle join on the code hash.
    """
    code_hash = xxhash64(CODE).alias("code_hash")
    hashes, code_count = materialize_summing(sold_codes.select(code_hash), lit(1))
    listings = vehicles.filter(not_null(CODE, "marca")).select(code_hash, *VEHICLE)
    if code_count <= max_broadcast_codes:
        listings = listings.join(broadcast(hashes), "code_hash", "left_semi")
    else:
        listings = lookup_join(listings.distinct(), hashes, ["code_hash"], "left_semi")
    sketch = hll_sketch_agg("code_hash", SKETCH_BITS)
    return listings.groupBy(*VEHICLE).agg(hll_sketch_estimate(sketch).alias("estimate"))


def update_pull_sketches(lake: Lake, feed: DataFrame) -> Table:
    """Update the stored HyperLogLog sketch of distinct fitments for each pull.

    ``feed`` only needs to contain new records. Merging into the stored sketches is idempotent, so
    late-arriving and duplicate records are safe.
    """
    table = lake.table(SKETCHES_TABLE)
    fitment_hash = when(~is_keyless(), xxhash64(*FITMENT_KEY))
    sketches = (
        explode_delimited(feed, "complemento", "|", position="position")
        .groupBy(LOAD_TIME)
        .agg(hll_sketch_agg(fitment_hash, SKETCH_BITS).alias("sketch"))
    )
    if table.exists():
        sketches_by_pull = sketches.union(table.read()).groupBy(LOAD_TIME)
        sketches = sketches_by_pull.agg(hll_union_agg("sketch").alias("sketch"))
    table.write(sketches)
    return table


def estimate_distinct_fitments(sketches: DataFrame) -> DataFrame:
    """Estimate per-pull and cumulative distinct fitment counts, returning one row per pull."""
    return sketches.selectExpr(
        LOAD_TIME,
        "hll_sketch_estimate(sketch) AS pull_estimate",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY {LOAD_TIME})) AS total_estimate",
    )


def estimate_percentiles(
    products: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each measure per category."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        measure_values(products)
        .groupBy("categoria", "measure")
        .agg(
            count("*").alias("products"),
            lit(list(percentiles)).alias("percent"),
            percentile_approx("value", quantiles, RANK_ACCURACY).alias("value"),
        )
        .selectExpr(
            "categoria", "measure", "products", "inline(arrays_zip(percent, value))"
        )
        .select("categoria", "measure", "percent", "products", "value")
    )


def find_frequent_codes(feed: DataFrame, min_share: float) -> DataFrame:
    """Return row counts for codes that make up at least ``min_share`` of the rows with a code.

    A frequent-items pass with a fixed number of counters finds the candidates. A second pass counts
    them and groups all other codes together, so both passes shuffle only a few counters per task.
    """
    codes = feed.select(CODE).filter(not_null(CODE))
    frequent_items = codes.stat.freqItems([CODE], min_share / 2).toDF("candidates")
    candidates = broadcast(
        frequent_items.select(explode("candidates").alias("candidate"))
    )
    return (
        codes.join(candidates, col(CODE) == col("candidate"), "left")
        .groupBy("candidate")
        .count()
        .selectExpr("*", "count / sum(count) OVER () AS share")
        .filter(isnotnull("candidate") & (col("share") >= min_share))
        .selectExpr(f"candidate AS {CODE}", "count AS estimate")
    )


def approx_products_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of available parts per vehicle."""
    attributes, aliases, vehicles = read_catalog(spark, data_dir)
    return estimate_codes_per_vehicle(get_sold_codes(attributes, aliases), vehicles)


def approx_fitments_across_pulls(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate distinct fitments per pull and to date, from small stored sketches."""
    feed = read_table(spark, data_dir, "vehicle_feed")
    return estimate_distinct_fitments(
        update_pull_sketches(lake or Lake.scratch(spark), feed).read()
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sizes and weights per category, to set plausible ranges."""
    attributes = read_table(spark, data_dir, "product_attributes")
    return estimate_percentiles(product_measures(attributes))


def approx_hot_codes(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent manufacturer codes in the feed without counting every code."""
    return find_frequent_codes(read_table(spark, data_dir, "vehicle_feed"), min_share)
