"""Naive reference implementations for verifying the distributed graph algorithms."""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.building import load_rows

Graph = dict[Hashable, set]


def load_friend_graph(data_dir: str) -> Graph:
    """Load a directed graph mapping each user to the other known users they list as friends."""
    graph = defaultdict(set)
    for row in load_rows(data_dir, "site_users"):
        if row["user_id"] is not None:
            graph[row["user_id"]].update((row["friends"] or "").split(", "))
    return {
        user: (friends & graph.keys()) - {user, "", "None"}
        for user, friends in graph.items()
    }


def build_undirected_graph(edges: Iterable[tuple], nodes: Iterable = ()) -> Graph:
    graph = defaultdict(set, {node: set() for node in nodes})
    for src, dst in edges:
        if src != dst:
            graph[src].add(dst)
            graph[dst].add(src)
    return dict(graph)


def friendships(data_dir: str) -> Graph:
    graph = load_friend_graph(data_dir)
    return build_undirected_graph(
        ((user, friend) for user in graph for friend in graph[user]), graph
    )


def generate_edge_case_graph(seed: int, chain: int) -> Graph:
    """Generate a random core with a hub, clique, tail and separate chain, using random node ids."""
    rng = random.Random(seed)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(160)]
    edges += [(0, node) for node in range(0, 80, 2)]
    edges += [(src, dst) for src in range(72, 80) for dst in range(72, 80)]
    edges += [
        (node, node + 1) for node in range(79, 80 + 2 * chain) if node != 79 + chain
    ]
    node_ids = rng.sample(range(10**12), 81 + 2 * chain)
    return build_undirected_graph((node_ids[src], node_ids[dst]) for src, dst in edges)


def create_edges_df(spark: SparkSession, graph: Graph) -> DataFrame:
    edges = [{"src": src, "dst": dst} for src in graph for dst in graph[src]]
    return spark.createDataFrame(pa.Table.from_pylist(edges))


def nearest(graph: Graph, sources: Iterable) -> dict:
    """Map each reachable node to (hop count, nearest source), breaking ties by smallest source."""
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = defaultdict(list)
        for node, (hops, source) in frontier.items():
            for neighbour in graph[node] - visited.keys():
                candidates[neighbour].append((hops + 1, source))
        frontier = {
            node: min(node_candidates) for node, node_candidates in candidates.items()
        }
        visited = visited | frontier
    return visited


def find_connected_components(graph: Graph) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for node in sorted(graph):
        if node not in component_ids:
            component_ids.update(dict.fromkeys(nearest(graph, [node]), node))
    return component_ids


def cores(graph: Graph) -> dict:
    """Compute k-core numbers by repeatedly removing a node of minimum remaining degree."""
    degrees = {node: len(graph[node]) for node in graph}
    core_numbers = {}
    k = 0
    while degrees:
        node = min(degrees, key=degrees.get)
        core_numbers[node] = k = max(k, degrees.pop(node))
        for neighbour in graph[node] & degrees.keys():
            degrees[neighbour] -= 1
    return core_numbers


def compute_modularity(graph: Graph, community: dict) -> float:
    total_degree = sum(map(len, graph.values()))
    internal_degree = sum(
        community[src] == community[dst] for src in graph for dst in graph[src]
    )
    volumes = defaultdict(int)
    for node, neighbours in graph.items():
        volumes[community[node]] += len(neighbours)
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )
