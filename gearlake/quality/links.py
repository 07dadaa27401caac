"""Checks on the two joins that build gold: unmatched rows, fan-out and incorrect matches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
)

from gearlake.columns import CODE, LOAD_TIME, PRODUCT_KEY, VEHICLE
from gearlake.functions.nulls import not_null
from gearlake.functions.text import normal_code
from gearlake.operators.joins import lookup_join
from gearlake.operators.ranking import weighted_mode
from gearlake.plans.links import (
    get_alias_pairs,
    get_distinct_fitments,
    product_links,
    seller_codes,
    build_seller_mappings,
)
from gearlake.session import materialize, materialize_all, run_concurrently
from gearlake.sources.tables import read_catalog, read_table


def find_duplicate_aliases(aliases: DataFrame) -> DataFrame:
    """Find duplicate aliases: ``ambiguous`` if they map to multiple codes, else ``repeated``."""
    return (
        aliases.filter(not_null("alias"))
        .groupBy("alias", CODE)
        .count()
        .groupBy("alias")
        .agg(
            F.sum("count").alias("row_count"),
            sort_array(collect_list(CODE)).alias("codes"),
        )
        .filter("row_count > 1")
        .selectExpr(
            "alias",
            "if(size(codes) > 1, 'ambiguous', 'repeated') AS kind",
            "row_count",
            "codes",
        )
    )


def find_products_without_vehicles(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Find products with no matching vehicle; ``reason`` identifies the first failed lookup."""
    alias_rows = aliases.selectExpr("alias AS codigo", CODE).filter(not_null("codigo"))
    match_status = (
        lookup_join(
            alias_rows,
            get_distinct_fitments(vehicles).withColumn("fitted", lit(True)),
            [CODE],
            "left",
        )
        .groupBy("codigo")
        .agg(count(CODE).alias("codes"), F.max("fitted").alias("fitted"))
    )
    reason = """CASE WHEN codigo IS NULL THEN 'no_codigo' WHEN codes IS NULL THEN 'no_alias'
                     WHEN codes = 0 THEN 'no_code' ELSE 'no_vehicle' END"""
    return (
        lookup_join(
            attributes.select(*PRODUCT_KEY).distinct(), match_status, ["codigo"], "left"
        )
        .filter("fitted IS NULL")
        .selectExpr(*PRODUCT_KEY, f"{reason} AS reason")
    )


def find_codes_without_products(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Find manufacturer codes that have fitments but no matching product."""
    sellers = seller_codes(attributes).withColumn("sold", lit(True))
    seller_counts = (
        lookup_join(get_alias_pairs(aliases), sellers, ["codigo"], "left")
        .groupBy(CODE)
        .agg(count("sold").alias("sellers"))
    )
    vehicle_stats = (
        vehicles.filter(not_null(CODE))
        .groupBy(CODE)
        .agg(
            count_distinct(*VEHICLE).alias("vehicles"),
            F.max(LOAD_TIME).alias("last_listed"),
        )
    )
    return (
        vehicle_stats.join(seller_counts, CODE, "left")
        .filter("nvl(sellers, 0) = 0")
        .selectExpr(CODE, "sellers IS NOT NULL AS has_alias", "vehicles", "last_listed")
    )


def find_manufacturer_mismatches(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Find links where the product's manufacturer is not among those listed for the code."""
    manufacturers = (
        vehicles.filter(not_null(CODE, "fabricante"))
        .groupBy(CODE, "fabricante")
        .count()
    )
    top_manufacturers = weighted_mode(
        manufacturers, [CODE], "fabricante", weight="count"
    ).toDF(CODE, "listed_fabricante")
    links = product_links(attributes, aliases, "fabricante").filter(
        not_null("fabricante")
    )
    unmatched = lookup_join(links, manufacturers, [CODE, "fabricante"], "left_anti")
    return lookup_join(unmatched, top_manufacturers, [CODE]).select(
        "codigo", "fabricante", CODE, "listed_fabricante"
    )


def compute_gold_fanout(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute gold row counts per code by multiplying counts instead of running the full join."""
    products = attributes.select(*PRODUCT_KEY).distinct().groupBy("codigo").count()
    alias_counts = (
        aliases.groupBy("alias", CODE).count().toDF("codigo", CODE, "alias_rows")
    )
    matched = lookup_join(alias_counts, products, ["codigo"]).selectExpr(
        CODE, "count * alias_rows"
    )
    unmatched = products.join(
        alias_counts.select("codigo").distinct(), "codigo", "left_anti"
    )
    link_counts = (
        matched.union(unmatched.select(lit(None), "count"))
        .toDF(CODE, "links")
        .groupBy(CODE)
        .agg(F.sum("links").alias("links"))
    )
    return link_counts.join(vehicles.groupBy(CODE).count(), CODE, "left").selectExpr(
        CODE,
        "links",
        "nvl(count, 0) AS vehicle_rows",
        "links * nvl(count, 1) AS gold_rows",
    )


def _reach(
    aliases: DataFrame,
    vehicles: DataFrame,
    prefix: str,
    key_func: Callable[[str], Column],
) -> DataFrame:
    """Count the codes and vehicles each alias matches after applying ``key_func`` to join keys.

    ``prefix`` names the alias column and prefixes the two count columns.
    """
    links, fitments = materialize_all(
        get_alias_pairs(
            aliases.withColumns({name: key_func(name) for name in ("alias", CODE)})
        ),
        get_distinct_fitments(vehicles.withColumn(CODE, key_func(CODE)), *VEHICLE),
    )
    primary_codes, extra_fitments = build_seller_mappings(links, fitments)
    return lookup_join(
        primary_codes, extra_fitments.groupBy("code_set").count(), ["code_set"], "left"
    ).selectExpr(
        f"codigo AS {prefix}",
        f"codes AS {prefix}_codes",
        f"width + nvl(count, 0) AS {prefix}_vehicles",
    )


def compute_normalization_gains(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compare code and vehicle counts per seller code under exact and normalized matching."""
    fitments = materialize(get_distinct_fitments(vehicles, *VEHICLE))
    exact_counts, normalized_counts = run_concurrently(
        attributes.sparkSession,
        lambda: _reach(aliases, fitments, "exact", col),
        lambda: _reach(aliases, fitments, "normal", normal_code),
    )
    sellers = (
        seller_codes(attributes)
        .join(exact_counts.withColumnRenamed("exact", "codigo"), "codigo", "left")
        .withColumn("normal", normal_code("codigo"))
    )
    return (
        lookup_join(sellers, normalized_counts, ["normal"], "left")
        .drop("normal")
        .fillna(0)
    )


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller codes with multiple alias rows, which cause join fan-out in gold."""
    return find_duplicate_aliases(read_table(spark, data_dir, "code_aliases"))


def unlinked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products with no matching vehicle in gold, with the reason for each."""
    return find_products_without_vehicles(*read_catalog(spark, data_dir))


def unsold_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes that have fitments but are excluded from gold because no product matches."""
    return find_codes_without_products(*read_catalog(spark, data_dir))


def maker_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag alias links where the product's manufacturer is not one the API lists for the code."""
    return find_manufacturer_mismatches(*read_catalog(spark, data_dir))


def gold_fanout_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected gold row counts per manufacturer code for sizing and reconciliation."""
    return compute_gold_fanout(*read_catalog(spark, data_dir))


def normalized_code_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matches gained by ignoring case, punctuation and leading zeros in codes."""
    return compute_normalization_gains(*read_catalog(spark, data_dir))
