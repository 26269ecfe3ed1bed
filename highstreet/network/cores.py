"""K-core decomposition: compute the core number of each user in the friend network.

Each node's upper bound starts at its degree. A bound of k is lowered when fewer than k neighbours
have a bound of at least k. At convergence, the bounds are the core numbers. Updates mostly cascade
among nodes with the same bound (a *shell*), so shells are the unit of work: a task processes a
whole cascade locally, which takes far fewer Spark jobs than running one per cascade step. A shell
too large for one task is split into blocks. After the first iteration, only the frontier is
rechecked: the nodes with a neighbour whose bound has just dropped below their own.

Per-node tables compress so well that Spark would collect and broadcast them in every iteration, so
their joins use a sort-merge hint.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.network.graph import FriendGraph
from highstreet.operators.components import connected_components
from highstreet.operators.edges import (
    EDGES_PER_BLOCK,
    EdgeIndex,
    find_outgoing_edge_indices,
)
from highstreet.operators.joins import group_sizes, skew_join
from highstreet.sources.scratch import MaterializedTable, materialize, temporary_table
from highstreet.sources.tables import read_table


def compute_core_numbers(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``degree`` and ``core_number`` per ``node`` from materialized, bidirectional edges."""
    with EdgeIndex(edges) as index:
        anchored = _anchors(edges, index.degrees, edges_per_block)
        initial_state = anchored.selectExpr(
            "*", "degree AS bound", "degree > 1 AS is_shaken"
        )
        state = MaterializedTable(initial_state, frontier=F.count_if("is_shaken"))
        while state.figures["frontier"]:
            node_blocks = _assign_blocks(state.rows, edges_per_block)
            new_bounds = (
                _summarize_neighbourhoods(
                    index, node_blocks, node_blocks.filter("is_shaken")
                )
                .groupBy("bound", "block")
                .applyInArrow(_tighten_bounds, "node long, bound long, earlier long")
            )
            with temporary_table(new_bounds.filter("bound < earlier")) as updates:
                state.advance(
                    _apply_bound_updates(updates, state.rows, index),
                    frontier=F.count_if("is_shaken"),
                )
    return state.rows.select(
        "node", "degree", F.col("bound").cast("int").alias("core_number")
    )


def _apply_bound_updates(
    updates: DataFrame, state: DataFrame, index: EdgeIndex
) -> DataFrame:
    """Apply the lowered bounds and flag nodes that lose support, and their chains, for recheck."""
    neighbour_updates = (
        index.send(updates).groupBy("dst").agg(F.min("bound"), F.max("earlier"))
    )
    lost_support = F.expr("coalesce(lowest < bound AND bound <= highest, false)")
    return (
        state.join(
            updates.selectExpr("node", "bound AS lowered").hint("merge"), "node", "left"
        )
        .join(
            neighbour_updates.toDF("node", "lowest", "highest").hint("merge"),
            "node",
            "left",
        )
        .withColumn("bound", F.coalesce("lowered", "bound"))
        .withColumn("is_shaken", F.max(lost_support).over(Window.partitionBy("anchor")))
        .select(*state.columns)
    )


def _anchors(edges: DataFrame, degrees: DataFrame, edges_per_block: int) -> DataFrame:
    """Add ``anchor``, the block assignment key: the node itself or its chain's representative.

    A chain of degree-2 nodes is peeled one node at a time, so it must stay in one block if it fits.
    """
    chain_nodes = degrees.filter("degree = 2").select("node").hint("merge")
    chain_edges = skew_join(edges, chain_nodes.toDF("src"), "src", "left_semi")
    chains = connected_components(
        skew_join(chain_edges, chain_nodes.toDF("dst"), "dst", "left_semi")
    )
    short_chain_sizes = group_sizes(chains, "component").filter(
        2 * F.col("group_size") <= edges_per_block
    )
    short_chains = skew_join(
        chains, short_chain_sizes.hint("merge"), "component", "left_semi"
    )
    anchored = degrees.join(short_chains.hint("merge"), "node", "left")
    return anchored.selectExpr("node", "degree", "coalesce(component, node) AS anchor")


def _assign_blocks(state: DataFrame, edges_per_block: int) -> DataFrame:
    """Assign each frontier node a ``block`` within its shell; other nodes get null."""
    num_blocks = F.ceil(F.sum("degree") / edges_per_block).alias("blocks")
    shells = state.filter("is_shaken").groupBy("bound").agg(num_blocks)
    block = F.when(F.col("is_shaken"), F.pmod(F.xxhash64("anchor"), F.col("blocks")))
    return skew_join(state, shells, "bound", "left").select(
        "node", "bound", "is_shaken", block.alias("block")
    )


def _summarize_neighbourhoods(
    index: EdgeIndex, nodes: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Count each frontier node's ``neighbours`` by ``level`` (their bound, capped at the node's).

    Only neighbours in the same block keep their id, as ``peer``. The rest are aggregated by level
    before the shuffle, so even a hub produces few rows.
    """
    dst_state = nodes.selectExpr(
        "node AS dst", "bound AS their_bound", "block AS their_block"
    )
    return (
        skew_join(index.send(frontier), dst_state.hint("merge"), "dst")
        .selectExpr(
            "bound",
            "block",
            "src AS node",
            "least(bound, their_bound) AS level",
            "if(bound = their_bound AND block = their_block, dst, NULL) AS peer",
        )
        .groupBy("bound", "block", "node", "level", "peer")
        .agg(F.count("*").alias("neighbours"))
    )


def _tighten_bounds(block: pa.Table) -> pa.Table:
    """Lower the bounds of nodes with too few supporting neighbours, cascading within the block."""
    block = block.sort_by([("node", "ascending"), ("level", "descending")])
    bound = block["bound"][0].as_py()
    level = block["level"].to_numpy()
    neighbours = block["neighbours"].to_numpy()
    nodes, first_row, node_indices = np.unique(
        block["node"].to_numpy(), return_index=True, return_inverse=True
    )
    running_total = neighbours.cumsum()
    count_at_or_above = (
        running_total - (running_total - neighbours)[first_row][node_indices]
    )
    h_index = np.maximum.reduceat(np.minimum(level, count_at_or_above), first_row)

    sources = node_indices[block["peer"].is_valid().to_numpy()]
    targets = np.searchsorted(nodes, block["peer"].drop_null().to_numpy())
    support = np.add.reduceat(np.where(level == bound, neighbours, 0), first_row)
    to_peel = np.flatnonzero(support < bound)
    while to_peel.size:
        affected, decrements = np.unique(
            targets[find_outgoing_edge_indices(sources, to_peel)], return_counts=True
        )
        was_supported = support[affected] >= bound
        support[affected] -= decrements
        to_peel = affected[was_supported & (support[affected] < bound)]

    new_bounds = np.where(support < bound, np.minimum(h_index, bound - 1), bound)
    return pa.table(
        {"node": nodes, "bound": new_bounds, "earlier": np.full(len(nodes), bound)}
    )


def compute_user_core_numbers(users: DataFrame) -> DataFrame:
    """Return each user's ``friend_count`` and ``core_number``, both 0 for users with no friends."""
    graph = FriendGraph(users)
    return graph.for_every_user(
        compute_core_numbers(materialize(graph.friendships()))
    ).select(
        "user_id",
        F.zeroifnull("degree").alias("friend_count"),
        F.zeroifnull("core_number").alias("core_number"),
    )


def friend_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest k for which each user belongs to the k-core of the friend network."""
    return compute_user_core_numbers(read_table(spark, data_dir, "site_users"))
