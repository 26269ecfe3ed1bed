"""Market rankings and summaries by city and state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.listings import get_business_cities
from highstreet.features.reviews import (
    has_valid_rating,
    ranking_score,
    score_businesses,
)
from highstreet.operators.joins import skew_join
from highstreet.operators.ranking import top_k_per_group
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_tables

TOP_PER_CITY = 20


def rank_within_cities(
    businesses: DataFrame, reviews: DataFrame, k: int = TOP_PER_CITY
) -> DataFrame:
    """Return the top ``k`` businesses per city by review score."""
    scores = score_businesses(reviews).select(
        "business_id", ranking_score().alias("score")
    )
    scores_with_city = get_business_cities(businesses).join(scores, "business_id")
    sort_order = [F.desc_nulls_last("score"), "business_id"]
    top_k = top_k_per_group(scores_with_city, ["state", "city"], sort_order, k)
    return top_k.select("state", "city", "position", "business_id", "score")


def summarize_markets(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Roll up business, rating and reviewer metrics by city, by state and overall.

    Ratings are pre-aggregated into a histogram per business before any join. The exact median is
    computed from the few distinct values and their frequencies, which avoids sorting the reviews.
    """
    cities = materialize(get_business_cities(businesses))
    ratings = reviews.filter(has_valid_rating())
    histogram = ratings.groupBy("business_id", "stars").agg(
        F.count("*").alias("ratings")
    )
    business_metrics = _rollup_by_region(cities, business_count=F.count("*"))
    rating_metrics = _rollup_by_region(
        histogram.join(cities, "business_id"),
        rating_count=F.sum("ratings"),
        mean_stars=F.sum(F.col("stars") * F.col("ratings")) / F.sum("ratings"),
        median_stars=F.percentile("stars", 0.5, F.col("ratings")),
    )
    reviewers = skew_join(
        ratings.select("business_id", "user_id").distinct(), cities, "business_id"
    )
    reviewer_metrics = _rollup_by_region(
        reviewers.select("state", "city", "user_id").distinct(),
        reviewer_count=F.count_distinct("user_id"),
    )
    fallback_total_row = businesses.sparkSession.sql("SELECT 'all' AS level")

    combined = business_metrics
    for metrics in (rating_metrics, reviewer_metrics, fallback_total_row):
        combined = combined.unionByName(metrics, allowMissingColumns=True)
    count_columns = ("business_count", "rating_count", "reviewer_count")
    return combined.groupBy("level", "state", "city").agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in count_columns),
        *(F.max(name).alias(name) for name in ("mean_stars", "median_stars")),
    )


def _rollup_by_region(df: DataFrame, **metrics: Column) -> DataFrame:
    level = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    agg_exprs = (metric.alias(name) for name, metric in metrics.items())
    return df.rollup("state", "city").agg(level.alias("level"), *agg_exprs)


def top_businesses_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 businesses in each city by review score."""
    return rank_within_cities(*read_tables(spark, data_dir, "businesses", "reviews"))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize businesses, ratings and reviewers by city, by state and overall."""
    return summarize_markets(*read_tables(spark, data_dir, "businesses", "reviews"))
