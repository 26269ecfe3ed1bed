"""PageRank on the friend network: influence comes from incoming links, not friend list length."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.network.graph import FriendGraph
from highstreet.operators.edges import EdgeIndex
from highstreet.sources.scratch import MaterializedTable, materialize
from highstreet.sources.tables import read_table

DAMPING = 0.85
ITERATIONS = 20


def rank_influence(
    users: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each user's in-degree and PageRank ``influence`` after a fixed number of iterations.

    Influence is the rank ``received`` over incoming links plus a uniform base rank. It always sums
    to 1, so the base rank follows from the total received. The metrics collected while writing the
    state determine the base rank for two iterations, so only every second iteration needs a write.
    """
    graph = FriendGraph(users)
    user_count = max(graph.nodes.count(), 1)
    links = materialize(graph.links())
    has_out_edges = F.col("degree") > 0
    metrics = {
        "received": F.zeroifnull(F.sum("received")),
        "received_by_senders": F.zeroifnull(
            F.sum(F.when(has_out_edges, F.col("received")))
        ),
        "senders": F.count_if(has_out_edges),
    }
    base_rank = 1 / user_count
    with EdgeIndex(links) as index:
        state = MaterializedTable(_init_pagerank_state(index), **metrics)
        for iterations_left in range(iterations, 0, -2):
            next_state = _propagate_influence(index, state.rows, base_rank, damping)
            if iterations_left > 1:
                non_dangling_rank = (
                    state.figures["received_by_senders"]
                    + state.figures["senders"] * base_rank
                )
                next_state = _propagate_influence(
                    index,
                    next_state,
                    (1 - damping * non_dangling_rank) / user_count,
                    damping,
                )
            state.advance(next_state, **metrics)
            base_rank = (1 - state.figures["received"]) / user_count

    in_degrees = links.groupBy(F.col("dst").alias("node")).count()
    return graph.for_every_user(in_degrees.join(state.rows, "node", "left")).select(
        "user_id",
        (F.zeroifnull("received") + base_rank).alias("influence"),
        F.zeroifnull("count").alias("listed_by"),
    )


def _init_pagerank_state(index: EdgeIndex) -> DataFrame:
    return index.degrees.withColumn("received", F.lit(0.0))


def _propagate_influence(
    index: EdgeIndex, state: DataFrame, base_rank: float, damping: float
) -> DataFrame:
    """Run one PageRank iteration. Isolated nodes need no row in the state."""
    contribution = damping * (F.col("received") + base_rank) / F.col("degree")
    contributions = state.filter("degree > 0").select(
        "node", contribution.alias("received")
    )
    return (
        index.send(contributions)
        .selectExpr("dst AS node", "0L AS degree", "received")
        .unionByName(_init_pagerank_state(index))
        .groupBy("node")
        .agg(F.max("degree").alias("degree"), F.sum("received").alias("received"))
    )


def friend_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by their influence in the friend network."""
    return rank_influence(read_table(spark, data_dir, "site_users"))
