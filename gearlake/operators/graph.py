"""Connected components and shortest paths in undirected graphs with edges ``(node, other)``.

Both algorithms iterate to convergence, shorten chains geometrically, and materialize each
iteration. Edges of high-degree nodes only go through map-side aggregations and joins that adaptive
query execution (AQE) can split.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, lit

from gearlake.operators.joins import lookup_join
from gearlake.session import materialize, materialize_summing, release, run_concurrently


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``root`` column to ``nodes`` with the minimum node of each connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Edges point from the higher node to the lower, and the edge count
    never grows.
    """
    links = edges.filter("node <> other").select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    links, num_changed = materialize_summing(links.distinct(), lit(1))
    while num_changed:
        previous = links
        links, num_changed = materialize_summing(
            _small_star(_large_star(previous)), col("moved")
        )
        release(previous)
    components = nodes.join(
        links.selectExpr("high AS node", "low AS root"), "node", "left"
    )
    components = materialize(components.withColumn("root", coalesce("root", "node")))
    release(links)
    return components


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _lowest_neighbours(links).withColumnRenamed("high", "low")
    return lookup_join(links, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    relinked = lookup_join(links, _lowest_neighbours(links), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, distance, source)`` for each node's nearest reachable source.

    Ties go to the lowest source. Edges must have a positive ``length``. Each iteration relaxes all
    edges, as in Bellman-Ford, along with *jumps*: exact shortcuts over unbranched chains that
    double in length every iteration (pointer jumping).
    """
    symmetric_edges = edges.filter("node <> other").selectExpr(
        "stack(2, node, other, other, node) AS (node, other)",
        "bigint(length) AS length",
    )
    shortest_edges = symmetric_edges.groupBy("node", "other").agg(
        F.min("length").alias("length")
    )
    adjacency, num_edges = materialize_summing(shortest_edges, lit(1))
    jumps, num_extendable = materialize_summing(
        _initial_jumps(adjacency), isnotnull("onward")
    )
    paths = sources.distinct().selectExpr("node", "0L AS distance", "node AS source")
    improved, jump_hops = True, 1
    while improved:
        jobs = [
            partial(
                materialize_summing, _relax(paths, adjacency, jumps), col("improved")
            )
        ]
        # A jump can only span more hops than the graph has edges if it is on a cycle.
        if num_extendable and jump_hops < num_edges:
            jobs.append(
                partial(materialize_summing, _double_jumps(jumps), isnotnull("onward"))
            )
        relaxed, *doubled = run_concurrently(edges.sparkSession, *jobs)
        release(paths)
        paths, improved = relaxed
        if doubled:
            release(jumps)
            jumps, num_extendable = doubled[0]
            jump_hops *= 2
    release(adjacency, jumps)
    return paths.drop("improved")


def _initial_jumps(edges: DataFrame) -> DataFrame:
    """Create a single-hop jump for each edge.

    A jump runs from ``node`` to ``other``, with ``via`` as its first hop. ``onward`` is the next
    node in the chain, or null if the chain ends or branches at ``other``.
    """
    chain_nodes = (
        edges.groupBy("other")
        .agg(
            count("*").alias("degree"),
            F.min("node").alias("one"),
            F.max("node").alias("two"),
        )
        .filter("degree = 2")
    )
    return lookup_join(edges, chain_nodes, ["other"], "left").selectExpr(
        "node", "other AS via", "other", "length", "if(node = one, two, one) AS onward"
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Extend each jump with the next jump along its chain."""
    next_jumps = jumps.selectExpr(
        "node AS other", "via AS onward", "struct(*) AS sequel"
    )
    extended = jumps.join(next_jumps, ["other", "onward"]).selectExpr(
        "node",
        "via",
        "sequel.other",
        "length + sequel.length AS length",
        "sequel.onward",
    )
    return extended.unionByName(jumps.filter("onward IS NULL"))


def _relax(paths: DataFrame, edges: DataFrame, jumps: DataFrame) -> DataFrame:
    """Relax all edges and jumps once; ``improved`` flags nodes whose best path changed."""
    all_edges = edges.union(jumps.filter("via <> other").select(*edges.columns))
    proposed = lookup_join(
        all_edges, paths.withColumnRenamed("node", "other"), ["other"]
    ).selectExpr(
        "node", "struct(distance + length AS distance, source, true AS improved) AS way"
    )
    current = paths.selectExpr(
        "node", "struct(distance, source, false AS improved) AS way"
    )
    shortest_paths = (
        current.union(proposed).groupBy("node").agg(F.min("way").alias("way"))
    )
    return shortest_paths.select("node", "way.*")
