"""Vehicle coverage metrics by hierarchy level, category and manufacturer, and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from gearlake.columns import CODE, LOAD_TIME, VEHICLE, VEHICLE_YEAR
from gearlake.functions.nulls import not_null
from gearlake.operators.joins import lookup_join, null_safe_join
from gearlake.operators.ranking import top_k
from gearlake.operators.reshape import find_missing_combinations
from gearlake.operators.salting import fanout_join
from gearlake.plans.links import (
    get_distinct_fitments,
    get_distinct_listings,
    product_links,
    build_seller_mappings,
    get_sold_codes,
)
from gearlake.plans.questions import count_codes_per_group
from gearlake.session import materialize, materialize_all
from gearlake.sources.tables import read_catalog, read_products, read_table


def count_codes_by_hierarchy(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Count distinct manufacturer and seller codes overall and per make, model and model year."""
    group_cols = ["level", *VEHICLE_YEAR]
    level_expr = (
        "elt(1 + bit_count(grouping_id()), 'ano', 'modelo', 'marca', 'all') AS level"
    )
    grouping_sets = [[CODE, *VEHICLE_YEAR[:depth]] for depth in range(4)]
    links, rollup = materialize_all(
        product_links(attributes, aliases),
        get_distinct_listings(vehicles, *VEHICLE_YEAR)
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(expr(level_expr)),
    )
    primary_codes, extra_seller_counts = build_seller_mappings(links, rollup)
    # Emit the grand total row even when there are no links.
    grand_total = links.sparkSession.sql("SELECT 'all', NULL, NULL, NULL, 0, 0")
    sold_codes = get_distinct_fitments(links).join(
        primary_codes.groupBy(CODE).count(), CODE, "left"
    )
    return (
        lookup_join(rollup, sold_codes, [CODE])
        .selectExpr(*group_cols, "1 AS codes", "nvl(count, 0) AS seller_codes")
        .union(extra_seller_counts.selectExpr(*group_cols, "0", "sellers"))
        .union(grand_total)
        .groupBy(*group_cols)
        .agg(F.sum("codes").alias("codes"), F.sum("seller_codes").alias("seller_codes"))
    )


def find_uncovered_categories(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return the (vehicle, category) pairs for which no parts are sold."""
    listings, sold_codes = materialize_all(
        vehicles.filter(not_null(*VEHICLE)).select(CODE, *VEHICLE).distinct(),
        get_sold_codes(attributes, aliases, "categoria").filter(not_null("categoria")),
    )
    coverage = materialize(
        listings.join(sold_codes, CODE, "left").select(*VEHICLE, "categoria").distinct()
    )
    counts = coverage.groupBy(*VEHICLE).agg(
        count("categoria").alias("covered_categories")
    )
    categories = attributes.filter(not_null("categoria")).select("categoria").distinct()
    return find_missing_combinations(
        coverage, counts.select(*VEHICLE), categories
    ).join(counts, VEHICLE)


def get_top_vehicles_by_category(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` vehicles by code count in each category."""
    sold_codes = get_sold_codes(attributes, aliases, "categoria")
    coverage = lookup_join(
        get_distinct_fitments(vehicles, *VEHICLE), sold_codes, [CODE]
    )
    counts = count_codes_per_group(coverage, ["categoria", *VEHICLE])
    ranked = top_k(counts, ["categoria"], [desc("qtd_produtos"), *VEHICLE], k)
    return ranked.select("categoria", "rank", *VEHICLE, "qtd_produtos")


def compute_manufacturer_shares(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute vehicle count, sole-supplier count and coverage share per category and manufacturer."""
    group_cols = ["categoria", "fabricante"]
    sold_codes, fitments = materialize_all(
        get_sold_codes(attributes.filter(not_null("fabricante")), aliases, *group_cols),
        get_distinct_fitments(vehicles, *VEHICLE),
    )
    coverage = materialize(
        fanout_join(sold_codes, fitments, [CODE])
        .select(*group_cols, *VEHICLE)
        .distinct()
    )
    manufacturer_counts = coverage.groupBy("categoria", *VEHICLE).agg(
        count("*").alias("makers")
    )
    vehicle_counts = (
        null_safe_join(coverage, manufacturer_counts, ["categoria", *VEHICLE])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("vehicles"),
            expr("count_if(makers = 1)").alias("sole_vehicles"),
        )
    )
    return null_safe_join(
        vehicle_counts, manufacturer_counts.groupBy("categoria").count(), ["categoria"]
    ).selectExpr(*vehicle_counts.columns, "vehicles / count AS share")


def compute_make_trends(
    attributes: DataFrame, aliases: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count sold codes per pull and make, zero-filled, with the change from the previous pull."""
    sold_codes = get_sold_codes(attributes, aliases).withColumn("sold", lit(True))
    counts = materialize(
        lookup_join(
            feed.select(LOAD_TIME, "marca", CODE).distinct(), sold_codes, [CODE], "left"
        )
        .groupBy("marca", LOAD_TIME)
        .agg(count("sold").alias("codes"))
    )
    valid_counts = counts.dropna()
    makes = valid_counts.select("marca").distinct()
    pulls = counts.select(LOAD_TIME).distinct()
    zero_counts = find_missing_combinations(valid_counts, makes, pulls).withColumn(
        "codes", lit(0)
    )
    change_expr = f"codes - lag(codes) OVER (PARTITION BY marca ORDER BY {LOAD_TIME})"
    return valid_counts.union(zero_counts).selectExpr(
        LOAD_TIME, "marca", "codes", f"{change_expr} AS change"
    )


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available parts overall and for every make, model and model year."""
    return count_codes_by_hierarchy(*read_catalog(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories with no available parts for each known vehicle."""
    return find_uncovered_categories(*read_catalog(spark, data_dir))


def top_vehicles_per_category(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Rank the vehicles with the most parts available within each category."""
    return get_top_vehicles_by_category(*read_catalog(spark, data_dir), k)


def maker_coverage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each manufacturer's coverage share and sole-supplier vehicle count per category."""
    return compute_manufacturer_shares(*read_catalog(spark, data_dir))


def coverage_trend_by_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how many sold parts the compatibility service lists for each make across pulls."""
    return compute_make_trends(
        *read_products(spark, data_dir), read_table(spark, data_dir, "vehicle_feed")
    )
