"""Build the gold catalog with data quality fixes applied.

The standard gold build joins the silver tables as is. This build cleans them first: it
deduplicates rows, standardizes vehicle names and normalizes codes so that they match even when
leading zeros were dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, nullif, trim

from gearlake.columns import ALIAS_FIELDS, CODE, PLAUSIBLE_YEARS, PRODUCT_KEY, VEHICLE
from gearlake.functions.text import is_blank, normal_code
from gearlake.operators.joins import broadcast_if_small, lookup_join
from gearlake.plans.gold import SELLER_CODE_COLUMN, join_catalog
from gearlake.plans.links import get_alias_pairs
from gearlake.quality.attributes import merge_product_variants
from gearlake.quality.vehicles import build_standard_name_mapping
from gearlake.session import materialize_all, run_concurrently
from gearlake.sources.lake import Lake
from gearlake.sources.layers import load, store
from gearlake.sources.tables import read_catalog

CLEAN_CATALOG = "gold/clean_catalog"
CODELESS_PRODUCTS = "quarantine/codeless_products"
UNUSABLE_VEHICLES = "quarantine/unusable_vehicles"


def _is_valid_vehicle() -> Column:
    valid_year = isnotnull("ano") & col("ano").between(*PLAUSIBLE_YEARS)
    return (
        isnotnull(normal_code(CODE))
        & ~is_blank("marca")
        & ~is_blank("modelo")
        & valid_year
    )


def clean_aliases(attributes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each product's original seller code to its distinct normalized manufacturer codes."""
    pairs = get_alias_pairs(
        aliases.withColumns({name: normal_code(name) for name in ALIAS_FIELDS})
    )
    sellers = attributes.selectExpr("codigo AS alias").distinct()
    matched = lookup_join(
        pairs, sellers.withColumn("codigo", normal_code("alias")), ["codigo"]
    )
    return matched.select(*ALIAS_FIELDS)


def clean_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return distinct fitments that have a code, make, model and valid year.

    Codes are normalized, and make and model names are standardized. Trim levels are stripped of
    leading and trailing spaces and set to null if empty.
    """
    standardized = vehicles.filter(_is_valid_vehicle()).join(
        broadcast_if_small(build_standard_name_mapping(vehicles)), VEHICLE
    )
    return standardized.select(
        normal_code(CODE).alias(CODE),
        *[trim(f"standard_{name}").alias(name) for name in VEHICLE],
        "ano",
        nullif(trim("complemento"), lit("")).alias("complemento"),
    ).distinct()


def clean_catalog(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build one row per seller code, manufacturer code and fitment, keeping unmatched products."""
    products = merge_product_variants(attributes).select(*PRODUCT_KEY)
    inputs = materialize_all(
        products, clean_aliases(attributes, aliases), clean_vehicles(vehicles)
    )
    return join_catalog(*inputs)


def clean_catalog_build(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build a deduplicated gold catalog with standardized vehicle names and normalized join keys.

    Products without a seller code and invalid vehicle rows go to tables under ``quarantine/``.
    """
    lake = lake or Lake.scratch(spark)
    attributes, aliases, vehicles = read_catalog(spark, data_dir)
    catalog = load(
        store(lake.table(CLEAN_CATALOG), clean_catalog(attributes, aliases, vehicles))
    )
    gold_codes = catalog.select(col(SELLER_CODE_COLUMN).alias("codigo")).distinct()
    excluded = (
        attributes.select(*PRODUCT_KEY)
        .distinct()
        .join(gold_codes, "codigo", "left_anti")
    )
    run_concurrently(
        spark,
        lambda: store(lake.table(CODELESS_PRODUCTS), excluded.select(*PRODUCT_KEY)),
        lambda: store(
            lake.table(UNUSABLE_VEHICLES), vehicles.filter(~_is_valid_vehicle())
        ),
    )
    return catalog
