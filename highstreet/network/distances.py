"""Shortest-path distance from each user to the nearest award holder in the friend network.

Breadth-first search (BFS) covers most of a social graph in a few iterations, but would then need
one Spark job per hop along long chains. By that point the unvisited subgraph has split into small
connected components, so these are searched in parallel, each within a single task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.network.graph import FriendGraph
from highstreet.operators.components import connected_components
from highstreet.operators.edges import (
    EDGES_PER_BLOCK,
    EdgeIndex,
    find_outgoing_edge_indices,
)
from highstreet.operators.joins import skew_join
from highstreet.session import get_shuffle_partitions
from highstreet.sources.scratch import MaterializedTable, materialize
from highstreet.sources.tables import read_table

_INITIAL_BFS_STEPS = 4


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for every reachable ``node``.

    Ties go to the smallest origin id. ``edges`` must be materialized and bidirectional, and
    ``origins`` must contain distinct nodes.
    """
    initial_state = origins.selectExpr(
        "node", "0 AS hops", "node AS origin", "true AS is_frontier"
    )
    visited = MaterializedTable(initial_state)
    hops, steps = 0, _INITIAL_BFS_STEPS
    while edges is not None:
        with EdgeIndex(edges) as index:
            for _ in range(steps):
                hops += 1
                visited.advance(
                    _expand_frontier(index, visited.rows),
                    frontier=F.count_if("is_frontier"),
                )
                if not visited.figures["frontier"]:
                    return visited.rows.drop("is_frontier")
        edges = _resolve_small_components(edges, visited, hops, edges_per_block)
        steps *= 2
    return visited.rows.drop("is_frontier")


def _expand_frontier(index: EdgeIndex, visited: DataFrame) -> DataFrame:
    """Run one BFS step, assigning each newly visited node the smallest origin it receives."""
    messages = index.send(visited.filter("is_frontier")).selectExpr(
        "dst AS node", "hops + 1 AS hops", "origin", "true AS is_offer"
    )
    current_state = visited.selectExpr("node", "hops", "origin", "false AS is_offer")
    current_origin = F.min(F.when(~F.col("is_offer"), F.col("origin")))
    return (
        messages.unionByName(current_state)
        .groupBy("node")
        .agg(
            F.min("hops").alias("hops"),
            F.coalesce(current_origin, F.min("origin")).alias("origin"),
            F.bool_and("is_offer").alias("is_frontier"),
        )
    )


def _resolve_small_components(
    edges: DataFrame, visited: MaterializedTable, hops: int, edges_per_block: int
) -> DataFrame | None:
    """Search the unvisited components that fit in one task and add them to ``visited``.

    Return the edges of the larger components, or None if there are none.
    """
    edges_to_unvisited = skew_join(
        edges, visited.rows.selectExpr("node AS dst"), "dst", "left_anti"
    )
    frontier = visited.rows.filter("is_frontier").selectExpr("node AS src", "origin")
    remaining = MaterializedTable(
        skew_join(edges_to_unvisited, frontier, "src", "left"), edges=F.count("*")
    )

    components = connected_components(remaining.rows.filter("origin IS NULL")).toDF(
        "dst", "pocket"
    )
    labelled_edges = skew_join(remaining.rows, components, "dst", "left")
    labelled_edges = labelled_edges.withColumn("pocket", F.coalesce("pocket", "dst"))
    reachable = (
        labelled_edges.groupBy("pocket")
        .agg(
            (F.count("*") > edges_per_block).alias("is_large"),
            F.count("origin").alias("doors"),
        )
        .filter("doors > 0")
    )
    reachable_edges = MaterializedTable(
        skew_join(labelled_edges, reachable, "pocket"), large=F.count_if("is_large")
    )

    num_blocks = max(
        math.ceil(remaining.figures["edges"] / edges_per_block),
        get_shuffle_partitions(edges.sparkSession),
    )
    resolved_nodes = (
        reachable_edges.rows.filter("NOT is_large")
        .select(
            F.pmod(F.xxhash64("pocket"), F.lit(num_blocks)).alias("block"),
            "src",
            "dst",
            "origin",
        )
        .groupBy("block")
        .applyInArrow(_search_block, "node long, hops int, origin long")
        .withColumns({"hops": F.col("hops") + hops, "is_frontier": F.lit(False)})
    )
    visited.advance(visited.rows.unionByName(resolved_nodes))
    return (
        reachable_edges.rows.filter("is_large").select("src", "dst")
        if reachable_edges.figures["large"]
        else None
    )


def _search_block(block: pa.Table) -> pa.Table:
    """Run a local BFS over whole components, counting hops from the sources that have an origin."""
    block = block.sort_by("src")
    endpoints = np.stack([block["src"].to_numpy(), block["dst"].to_numpy()])
    nodes, codes = np.unique(endpoints, return_inverse=True)
    sources, targets = codes.reshape(endpoints.shape)
    unvisited = np.iinfo(np.int64).max
    origin = np.full(len(nodes), unvisited)
    origin[sources] = block["origin"].fill_null(unvisited).to_numpy()
    distance = np.zeros(len(nodes), np.int32)

    hops = 0
    frontier = np.flatnonzero(origin != unvisited)
    while frontier.size:
        hops += 1
        out_edges = find_outgoing_edge_indices(sources, frontier)
        out_edges = out_edges[origin[targets[out_edges]] == unvisited]
        np.minimum.at(origin, targets[out_edges], origin[sources[out_edges]])
        frontier = np.unique(targets[out_edges])
        distance[frontier] = hops
    return pa.table({"node": nodes, "hops": distance, "origin": origin}).filter(
        distance > 0
    )


def distance_to_award_holders(users: DataFrame) -> DataFrame:
    """Return each user's nearest award holder and distance in ``hops``, or nulls if unreachable.

    Ties go to the smallest user id.
    """
    graph = FriendGraph(users)
    holder_ids = (
        users.filter(F.col("elite").rlike("[0-9]")).select("user_id").distinct()
    )
    holders = graph.nodes.join(holder_ids, "user_id", "left_semi")
    nearest = find_nearest_origins(materialize(graph.friendships()), holders)
    nearest_with_ids = graph.with_user_id(nearest, "origin", "nearest_elite_id")
    return graph.for_every_user(nearest_with_ids).select(
        "user_id", "hops", "nearest_elite_id"
    )


def friend_hops_from_elite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of friendship hops from each user to the nearest award holder."""
    return distance_to_award_holders(read_table(spark, data_dir, "site_users"))
