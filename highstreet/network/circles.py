"""Local graph analytics: friend-of-friend suggestions, triangles and clustering coefficients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.network.graph import FriendGraph
from highstreet.operators.edges import out_degrees
from highstreet.operators.joins import skew_join
from highstreet.operators.overlap import SimilarityMeasure, OverlapSearch
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_table

SUGGESTION_SEARCH = OverlapSearch(
    k=10, measure=SimilarityMeasure.SHARED, skip_adjacent=True
)


def suggest_friends(
    users: DataFrame, search: OverlapSearch = SUGGESTION_SEARCH
) -> DataFrame:
    """For each user, return the non-friends with the most confirmed friends in common."""
    graph = FriendGraph(users)
    suggestions = search.run(graph.confirmed_friendships().toDF("member", "group"))
    suggestions = graph.with_user_id(suggestions, "member", "user_id")
    suggestions = graph.with_user_id(suggestions, "partner", "suggested_id")
    return suggestions.select(
        "user_id", "position", "suggested_id", F.col("shared").alias("common_friends")
    )


def count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return the ``triangle_count`` of every ``node`` that belongs to a triangle.

    Each edge is oriented towards its higher-degree endpoint. This bounds out-degree by the square
    root of twice the edge count and leaves hubs with few outgoing edges. Each triangle is found
    exactly once, by intersecting the adjacency lists of an edge's endpoints.
    """
    with_degrees = skew_join(
        edges.filter("src < dst"), degrees.toDF("src", "src_degree"), "src"
    )
    with_degrees = skew_join(with_degrees, degrees.toDF("dst", "dst_degree"), "dst")
    adjacency = materialize(
        with_degrees.selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS first",
            "if(src_degree <= dst_degree, dst, src) AS next",
        )
        .groupBy("first")
        .agg(F.collect_list("next").alias("ahead"))
    )
    candidate_edges = adjacency.filter(F.size("ahead") > 1).withColumn(
        "second", F.explode("ahead")
    )
    return (
        skew_join(candidate_edges, adjacency.toDF("second", "further"), "second")
        .withColumn("third", F.explode(F.array_intersect("ahead", "further")))
        .select(F.explode(F.array("first", "second", "third")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("triangle_count"))
    )


def measure_clustering(users: DataFrame) -> DataFrame:
    """Return each user's friend count, triangle count and local clustering coefficient."""
    graph = FriendGraph(users)
    edges = materialize(graph.friendships())
    degrees = materialize(out_degrees(edges))
    node_stats = degrees.join(count_triangles(edges, degrees), "node", "left")
    degree = F.zeroifnull("degree")
    triangles = F.zeroifnull("triangle_count")
    return graph.for_every_user(node_stats).select(
        "user_id",
        degree.alias("friend_count"),
        triangles.alias("triangle_count"),
        F.zeroifnull(F.try_divide(triangles, degree / 2 * (degree - 1))).alias(
            "clustering"
        ),
    )


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten new friends per user, ranked by the number of confirmed friends in common."""
    return suggest_friends(read_table(spark, data_dir, "site_users"))


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient in the friend graph."""
    return measure_clustering(read_table(spark, data_dir, "site_users"))
