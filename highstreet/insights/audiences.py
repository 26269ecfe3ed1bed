"""Business audience analysis: reviewer overlap and word of mouth between friends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.network.graph import explode_friends
from highstreet.operators.joins import (
    chunked_join,
    group_sizes,
    skew_join,
    filter_not_null,
)
from highstreet.operators.overlap import SimilarityMeasure, OverlapSearch
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_table, read_tables

SIMILARITY_SEARCH = OverlapSearch(k=10, measure=SimilarityMeasure.JACCARD, min_shared=2)


def find_similar_audiences(
    reviews: DataFrame, search: OverlapSearch = SIMILARITY_SEARCH
) -> DataFrame:
    """For each business, find the other businesses with the most similar set of reviewers."""
    reviewers = filter_not_null(reviews, "business_id", "user_id").select(
        "business_id", "user_id"
    )
    return search.run(reviewers.distinct().toDF("member", "group")).selectExpr(
        "member AS business_id",
        "position",
        "partner AS other_id",
        "shared AS shared_users",
        "score AS similarity",
    )


def compute_word_of_mouth(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each business's reviewers and those whose first review came after a listed friend's.

    This avoids a self-join of each business's reviewers. For each friend edge, the businesses of
    the user with fewer reviewed businesses are looked up for the other user. The cost of a prolific
    reviewer or high-degree user is therefore bounded by their friends' review counts.
    """
    first_reviews = materialize(
        filter_not_null(reviews, "user_id", "business_id", "date")
        .groupBy("user_id", "business_id")
        .agg(F.min("date").alias("at"))
    )
    counts = materialize(group_sizes(first_reviews, "user_id"))
    edges = explode_friends(users.select("user_id", "friends")).distinct()
    edges = skew_join(edges, counts.toDF("user_id", "own_visits"), "user_id")
    edges = skew_join(
        edges, counts.toDF("friend_id", "their_visits"), "friend_id"
    ).selectExpr(
        "user_id AS follower",
        "if(own_visits <= their_visits, user_id, friend_id) AS user_id",
        "if(own_visits <= their_visits, friend_id, user_id) AS busier_id",
        "least(own_visits, their_visits) AS group_size",
    )
    candidates = chunked_join(
        edges,
        skew_join(first_reviews, counts, "user_id"),
        ["user_id"],
        salt_by=["business_id"],
    )
    review_lookup = first_reviews.toDF("busier_id", "business_id", "busier_at")
    friend_led_counts = (
        skew_join(candidates, review_lookup, ["busier_id", "business_id"])
        .filter("if(follower = busier_id, at < busier_at, busier_at < at)")
        .groupBy("business_id")
        .agg(F.count_distinct("follower").alias("followers"))
    )
    return (
        group_sizes(first_reviews, "business_id")
        .join(friend_led_counts, "business_id", "left")
        .selectExpr(
            "business_id",
            "group_size AS reviewer_count",
            "zeroifnull(followers) AS friend_led_count",
            "zeroifnull(followers) / group_size AS friend_led_share",
        )
    )


def co_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, return the ten other businesses with the most similar audience."""
    return find_similar_audiences(read_table(spark, data_dir, "reviews"))


def friend_led_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure word of mouth: how many users first reviewed each business after a friend did."""
    return compute_word_of_mouth(*read_tables(spark, data_dir, "site_users", "reviews"))
