"""Exact and approximate matching of parts by fitment set or product name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, sort_array, struct

from gearlake.columns import CODE, VEHICLE_YEAR
from gearlake.functions.keys import set_hash
from gearlake.functions.nulls import not_null
from gearlake.functions.text import words
from gearlake.operators.joins import lookup_join
from gearlake.operators.matching import find_approximate_matches
from gearlake.operators.salting import fanout_join
from gearlake.operators.similarity import find_similar_sets
from gearlake.plans.links import get_distinct_fitments, get_sold_codes
from gearlake.session import materialize
from gearlake.sources.tables import read_catalog, read_table


def _build_fitment_sets(vehicles: DataFrame) -> DataFrame:
    """Return each code's distinct (make, model, year) fitments as ``(id, token)`` rows."""
    return (
        get_distinct_fitments(vehicles, *VEHICLE_YEAR)
        .select(CODE, struct(*VEHICLE_YEAR))
        .toDF("id", "token")
    )


def _group_by_fitment_set(
    attributes: DataFrame, aliases: DataFrame, fitments: DataFrame
) -> DataFrame:
    """Group codes by category and exact fitment set, adding each group's size, min and max code."""
    fingerprints = fitments.groupBy(col("id").alias(CODE)).agg(
        count("*").alias("fitments"), set_hash("token").alias("fingerprint")
    )
    sold_codes = get_sold_codes(attributes, aliases, "categoria").filter(
        not_null("categoria")
    )
    codes = materialize(sold_codes.join(fingerprints, CODE))
    group_cols = ["categoria", "fitments", "fingerprint"]
    groups = codes.groupBy(*group_cols).agg(
        F.min(CODE).alias("group_code"),
        F.max(CODE).alias("last_code"),
        count("*").alias("group_size"),
    )
    return lookup_join(codes, groups, group_cols)


def find_identical_fitment_groups(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return codes that have the same category and fitment set as at least one other code."""
    groups = _group_by_fitment_set(
        attributes, aliases, _build_fitment_sets(vehicles)
    ).filter("group_size > 1")
    return groups.select("categoria", CODE, "group_code", "group_size", "fitments")


def find_substitutes(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame, threshold: float
) -> DataFrame:
    """Find a substitute per category and code with a fitment similarity of at least ``threshold``.

    Codes with identical fitment sets substitute for each other, so only one representative per set
    is included in the similarity search.
    """
    fitments = materialize(_build_fitment_sets(vehicles))
    groups = materialize(_group_by_fitment_set(attributes, aliases, fitments))
    exact_matches = groups.filter("group_size > 1").selectExpr(
        "categoria",
        CODE,
        f"if({CODE} = group_code, last_code, group_code) AS substitute",
        "1D AS similarity",
    )
    distinct_sets = groups.filter(f"{CODE} = group_code").selectExpr(
        "categoria AS block", f"{CODE} AS id", "group_size = 1 AS seeking"
    )
    return exact_matches.union(
        find_approximate_matches(distinct_sets, fitments, threshold)
    )


def find_similar_names(attributes: DataFrame, threshold: float) -> DataFrame:
    """Return all product name pairs with a token set similarity of at least ``threshold``."""
    names = materialize(
        attributes.select("nome_sku")
        .filter(not_null("nome_sku"))
        .distinct()
        .withColumn("tokens", sort_array(array_distinct(words("nome_sku"))))
    ).filter("size(tokens) > 0")
    token_sets = names.groupBy("tokens").count()
    exact_matches = token_sets.filter("count > 1").selectExpr("tokens", "tokens", "1D")
    pairs = materialize(
        find_similar_sets(token_sets.select("tokens"), threshold).union(exact_matches)
    )
    pairs_with_left_name = pairs.join(names.toDF("one", "tokens"), "tokens")
    return (
        fanout_join(pairs_with_left_name, names.toDF("two", "other"), ["other"])
        .filter("tokens <> other OR one < two")
        .selectExpr(
            "least(one, two) AS name_a", "greatest(one, two) AS name_b", "similarity"
        )
    )


def interchangeable_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the manufacturer codes of a category that fit exactly the same vehicles and years."""
    return find_identical_fitment_groups(*read_catalog(spark, data_dir))


def substitute_codes(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Suggest a same-category substitute for each part, based on shared vehicles and years."""
    return find_substitutes(*read_catalog(spark, data_dir), threshold)


def similar_product_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate product names as candidates for catalogue deduplication."""
    return find_similar_names(
        read_table(spark, data_dir, "product_attributes"), threshold
    )
