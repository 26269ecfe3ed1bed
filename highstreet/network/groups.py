"""Connected components and community detection for the friend network."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.network.graph import FriendGraph
from highstreet.operators.components import connected_components
from highstreet.operators.edges import EdgeIndex, out_degrees
from highstreet.operators.joins import skew_join
from highstreet.sources.scratch import MaterializedTable, materialize
from highstreet.sources.tables import read_table

MIN_GAIN = 0.002

# One in this many nodes skips its move in each sweep, so neighbours do not oscillate indefinitely.
_SKIP_MOVE_ONE_IN = 4
# Simultaneous moves can cancel out, so the modularity gain is measured over this many sweeps.
_MAX_STALLED_SWEEPS = 2
_OFFERS_PER_PART = 50_000


def detect_communities(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Assign a ``community`` to every ``node`` of a bidirectional edge table using Louvain.

    In each sweep, nodes move simultaneously to the neighbouring community with the highest
    modularity gain. Once sweeps gain less than ``min_gain``, each community is contracted into one
    node of the next level. The algorithm stops when a whole level gains less than ``min_gain``.
    Sampling and tie-breaking are hash-based, so the result does not depend on partitioning.
    """
    graph = MaterializedTable(
        edges.withColumn("weight", F.lit(1).cast("bigint")), weight=F.count("*")
    )
    total_weight = max(graph.figures["weight"], 1)
    level_edges = graph.rows
    strengths = out_degrees(level_edges).withColumnRenamed("degree", "strength")
    assignments, seeds = None, itertools.count()
    while True:
        state = MaterializedTable(strengths.withColumn("chosen", F.col("node")))
        graph.advance(
            skew_join(
                level_edges, state.rows.selectExpr("node AS dst", "strength"), "dst"
            )
        )
        gains = []
        with EdgeIndex(graph.rows) as index:
            while (
                len(gains) <= _MAX_STALLED_SWEEPS
                or gains[-1] >= gains[-1 - _MAX_STALLED_SWEEPS] + min_gain
            ):
                next_state = _run_sweep(index, state.rows, total_weight, next(seeds))
                state.advance(
                    next_state, gain=F.sum(F.col("own_gain").cast("decimal(28, 6)"))
                )
                gains.append(float(state.figures["gain"] or 0) / total_weight)
        labels = state.rows.select("node", "community")
        if gains[-1] < min_gain:
            return labels if assignments is None else assignments
        assignments = (
            labels
            if assignments is None
            else _relabel(assignments, "community", labels)
        )
        level_edges = _contract_graph(graph.rows, labels)
        strengths = _compute_community_volumes(state.rows).toDF("node", "strength")


def _run_sweep(
    index: EdgeIndex, state: DataFrame, total_weight: int, seed: int
) -> DataFrame:
    """Move each node to its ``chosen`` community, message its neighbours and pick its next move.

    ``own_gain`` is a node's modularity gain relative to being a singleton. Messages carry the
    community's volume and edges carry the destination's strength, so messages need no further join.
    A node's messages go to one task in a single shuffle; a hub's messages are salted by community.
    """
    state = state.select("node", "strength", F.col("chosen").alias("community"))
    members = skew_join(state, _compute_community_volumes(state), "community")
    messages = index.send(members.drop("strength")).selectExpr(
        "dst AS node", "strength", "community", "weight", "volume", "false AS is_own"
    )
    self_messages = members.selectExpr(
        "node", "strength", "community", "0L", "volume - strength", "true"
    )
    gain = F.sum("weight") - F.col("strength") / total_weight * F.min("volume")
    is_own = F.col("is_own")
    skip_move = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(_SKIP_MOVE_ONE_IN)) == 0
    priority = F.struct(is_own & skip_move, "gain", F.xxhash64("community"))
    return (
        messages.union(self_messages)
        .withColumn(
            "part", F.pmod("community", F.ceil(F.col("strength") / _OFFERS_PER_PART))
        )
        .repartition("node", "part")
        .groupBy("node", "part", "strength", "community")
        .agg(gain.alias("gain"), F.some("is_own").alias("is_own"))
        .filter(is_own | ~skip_move)
        .groupBy("node")
        .agg(
            F.max("strength").alias("strength"),
            F.max_by("community", priority).alias("chosen"),
            F.max(F.when(is_own, F.col("community"))).alias("community"),
            F.max(F.when(is_own, F.col("gain"))).alias("own_gain"),
        )
    )


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate node edges into weighted edges between communities, dropping self-loops."""
    return (
        _relabel(_relabel(edges, "src", labels), "dst", labels)
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _compute_community_volumes(state: DataFrame) -> DataFrame:
    return state.groupBy("community").agg(F.sum("strength").alias("volume"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = skew_join(df, labels.toDF(column, "moved_to"), column)
    return joined.withColumn(column, F.col("moved_to")).select(*df.columns)


def _assign_group_ids(graph: FriendGraph, labels: DataFrame, kind: str) -> DataFrame:
    """Return each user's group id (smallest user id) and size; unlabelled users are singletons."""
    members = materialize(
        graph.for_every_user(labels).select(
            "user_id", F.coalesce(kind, "node").alias("label")
        )
    )
    groups = members.groupBy("label").agg(
        F.min("user_id").alias(f"{kind}_id"), F.count("*").alias(f"{kind}_size")
    )
    return skew_join(members, groups, "label").drop("label")


def find_user_components(users: DataFrame) -> DataFrame:
    """Return the ``component_id`` and ``component_size`` of each user's connected component."""
    graph = FriendGraph(users)
    return _assign_group_ids(
        graph, connected_components(graph.friendships()), "component"
    )


def find_user_communities(users: DataFrame) -> DataFrame:
    """Return the ``community_id`` and ``community_size`` of each user's community."""
    graph = FriendGraph(users)
    return _assign_group_ids(
        graph, detect_communities(graph.friendships()), "community"
    )


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into the connected components of the friend network."""
    return find_user_components(read_table(spark, data_dir, "site_users"))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into densely connected communities with few friendships between them."""
    return find_user_communities(read_table(spark, data_dir, "site_users"))
