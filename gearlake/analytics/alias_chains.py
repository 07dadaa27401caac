"""Graph analysis of the alias table, where two codes are adjacent if they share a seller code.

Superseded parts form long chains in this graph.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, lit

from gearlake.columns import CODE
from gearlake.operators.graph import find_nearest_sources, with_component_roots
from gearlake.operators.joins import lookup_join
from gearlake.plans.links import get_alias_pairs, get_distinct_fitments, seller_codes
from gearlake.session import materialize
from gearlake.sources.tables import read_catalog, read_table


def assign_code_families(aliases: DataFrame) -> DataFrame:
    """Return each code's family, identified by its minimum code, with its code and alias counts.

    Linking each alias's codes to their minimum connects them without generating all pairs.
    """
    pairs = get_alias_pairs(aliases)
    min_codes = pairs.groupBy("codigo").agg(F.min(CODE).alias("other"))
    pairs_with_min = lookup_join(pairs, min_codes, ["codigo"])
    edges = materialize(pairs_with_min.select(col(CODE).alias("node"), "other"))
    # Count each alias only once, at its minimum code.
    codes = edges.groupBy("node").agg(expr("count_if(node = other)").alias("aliases"))
    members = with_component_roots(codes, edges)
    family_sizes = members.groupBy("root").agg(
        count("*").alias("family_codes"), F.sum("aliases").alias("family_aliases")
    )
    return lookup_join(members, family_sizes, ["root"]).selectExpr(
        f"node AS {CODE}", "root AS family", "family_codes", "family_aliases"
    )


def _build_alias_edges(pairs: DataFrame) -> DataFrame:
    """Build weighted edges for aliases that link a code without fitments to another code.

    One hop has length 2. An alias with two codes becomes a direct edge. An alias with more becomes
    an intermediate node at length 1 from each code, which avoids generating all code pairs.
    """
    alias_stats = pairs.groupBy("codigo").agg(
        count("*").alias("codes"),
        F.min("node").alias("lowest"),
        every("fitted").alias("idle"),
    )
    return lookup_join(
        pairs, alias_stats.filter("codes > 1 AND NOT idle"), ["codigo"]
    ).selectExpr(
        "node",
        "if(codes = 2, lowest, 'a' || codigo) AS other",
        "if(codes = 2, 2, 1) AS length",
        "fitted",
    )


def find_nearest_fitted_codes(
    attributes: DataFrame, aliases: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return each seller code's nearest code with fitments and its distance in ``hops``."""
    fitted_codes = get_distinct_fitments(vehicles).withColumn("fitted", lit(True))
    # Prefix node ids with "a" or "c" so an alias can't collide with a code of the same value.
    pairs = materialize(
        lookup_join(get_alias_pairs(aliases), fitted_codes, [CODE], "left").selectExpr(
            "codigo", f"'c' || {CODE} AS node", "fitted IS NOT NULL AS fitted"
        )
    )
    edges = materialize(_build_alias_edges(pairs))
    nearest_sources = find_nearest_sources(edges, edges.filter("fitted").select("node"))
    candidate_expr = (
        "if(fitted, struct(0L AS distance, node AS source), struct(distance, source))"
    )
    nearest_codes = (
        lookup_join(pairs, nearest_sources, ["node"], "left")
        .filter("fitted OR source IS NOT NULL")
        .groupBy("codigo")
        .agg(expr(f"min({candidate_expr})").alias("way"))
        .selectExpr(
            "codigo",
            f"substr(way.source, 2) AS {CODE}",
            "int(way.distance DIV 2) AS hops",
        )
    )
    return seller_codes(attributes).join(nearest_codes, "codigo", "left")


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group manufacturer codes into families connected through shared seller codes."""
    return assign_code_families(read_table(spark, data_dir, "code_aliases"))


def nearest_fitted_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow alias chains from each seller code to the nearest code with known vehicles."""
    return find_nearest_fitted_codes(*read_catalog(spark, data_dir))
