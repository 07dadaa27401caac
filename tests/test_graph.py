"""Test connected components and shortest paths against a Python reference implementation."""

import heapq
import random
from collections import defaultdict
from itertools import pairwise

from gearlake.operators import graph
from tests.support import assert_rows_equal, create_df

NODES = range(260)


def make_mixed_graph():
    """Build a graph with a long shuffled chain, a cycle, a star, random edges, a self-loop and isolated nodes."""
    rng = random.Random(5)
    chain = rng.sample(range(128), 128)
    cycle = [*range(130, 141), 130]
    edges = [
        *pairwise(chain),
        *pairwise(cycle),
        *[(180, n) for n in range(150, 180)],
        (250, 250),
    ]
    edges += [(rng.randrange(200, 240), rng.randrange(200, 240)) for _ in range(45)]
    return [(*edge, rng.choice([1, 2])) for edge in edges + edges[:5]], chain[0]


def nearest(edges, sources):
    """Return each reachable node's distance and nearest source using Dijkstra, breaking ties by lowest ID."""
    adjacency = defaultdict(list)
    for node, neighbour, length in edges:
        adjacency[node].append((neighbour, length))
        adjacency[neighbour].append((node, length))
    visited = {}
    queue = sorted((0, source, source) for source in sources)
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = distance, source
            for neighbour, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, source, neighbour))
    return visited


def count_calls(monkeypatch, name):
    calls, original = [], getattr(graph, name)
    monkeypatch.setattr(
        graph, name, lambda *args: calls.append(name) or original(*args)
    )
    return calls


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    edges, _ = make_mixed_graph()
    iterations = count_calls(monkeypatch, "_large_star")
    nodes_df = spark.range(len(NODES)).toDF("node")
    components_df = graph.with_component_roots(
        nodes_df, create_df(spark, edges, "node long, other long, length int")
    )
    assert_rows_equal(
        components_df, [(node, min(nearest(edges, [node]))) for node in NODES]
    )
    assert len(iterations) <= 10


def test_shortest_paths_converge_in_few_iterations_on_long_chain(spark, monkeypatch):
    edges, chain_end = make_mixed_graph()
    sources = [chain_end, 133, 150, 151, 205, 230, 255]
    iterations = count_calls(monkeypatch, "_relax")
    distances_df = graph.find_nearest_sources(
        create_df(spark, edges, "node long, other long, length int"),
        create_df(spark, [(source,) for source in sources], "node long"),
    )
    assert_rows_equal(
        distances_df,
        [(node, *result) for node, result in nearest(edges, sources).items()],
    )
    assert len(iterations) <= 12
