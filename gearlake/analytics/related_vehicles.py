"""Vehicle similarity and clustering based on shared parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from gearlake.columns import CODE, VEHICLE
from gearlake.operators.graph import with_component_roots
from gearlake.operators.joins import lookup_join
from gearlake.operators.overlap import build_similarity_edges, find_top_k_neighbours
from gearlake.plans.links import get_distinct_fitments
from gearlake.session import materialize
from gearlake.sources.tables import read_table


def vehicle_parts(vehicles: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of vehicle (``owner``) and code (``item``)."""
    pairs = get_distinct_fitments(vehicles, *VEHICLE).select(struct(*VEHICLE), CODE)
    return materialize(pairs.toDF("owner", "item"))


def find_similar_vehicles(vehicles: DataFrame, k: int) -> DataFrame:
    """Return each vehicle's ``k`` nearest neighbours, ranked by the fraction of shared codes."""
    return find_top_k_neighbours(vehicle_parts(vehicles), k).selectExpr(
        "owner.*",
        "rank",
        "other.marca AS other_marca",
        "other.modelo AS other_modelo",
        "shared AS shared_codes",
        "similarity",
    )


def find_platform_groups(
    vehicles: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Label each vehicle with the minimum member and the size of its connected component."""
    parts = vehicle_parts(vehicles)
    edges = build_similarity_edges(parts, min_shared, min_similarity)
    members = with_component_roots(parts.selectExpr("owner AS node").distinct(), edges)
    return lookup_join(members, members.groupBy("root").count(), ["root"]).selectExpr(
        "node.*",
        "root.marca AS group_marca",
        "root.modelo AS group_modelo",
        "count AS group_size",
    )


def vehicle_shared_parts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each vehicle, find the most similar vehicles by fraction of shared parts."""
    return find_similar_vehicles(read_table(spark, data_dir, "vehicle_store"), k)


def vehicle_platform_groups(
    spark: SparkSession,
    data_dir: str,
    min_shared: int = 2,
    min_similarity: float = 0.25,
) -> DataFrame:
    """Find groups of vehicles that are likely built on the same platform."""
    return find_platform_groups(
        read_table(spark, data_dir, "vehicle_store"), min_shared, min_similarity
    )
