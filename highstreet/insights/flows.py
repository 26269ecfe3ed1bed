"""Visitor flows between cities. A user's home city is where they visited the most businesses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.features.listings import get_business_cities
from highstreet.features.reviews import has_valid_rating
from highstreet.operators.joins import skew_join, filter_not_null
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_tables

MIN_VISITS_FOR_HOME = 3


def count_city_visits(
    businesses: DataFrame, reviews: DataFrame, tips: DataFrame
) -> DataFrame:
    """Aggregate visits and ratings per user and city.

    ``visits`` counts the distinct businesses for which the user wrote a review or a tip.
    """
    cleaned_reviews = reviews.withColumn(
        "stars", F.when(has_valid_rating(), F.col("stars"))
    )
    visits = (
        filter_not_null(
            cleaned_reviews.unionByName(tips, allowMissingColumns=True), "user_id"
        )
        .groupBy("user_id", "business_id")
        .agg(F.count("stars").alias("ratings"), F.sum("stars").alias("stars"))
    )
    return (
        skew_join(
            visits,
            filter_not_null(get_business_cities(businesses), "state", "city"),
            "business_id",
        )
        .groupBy("user_id", "state", "city")
        .agg(
            F.count("*").alias("visits"),
            *(F.sum(name).alias(name) for name in ("ratings", "stars"))
        )
    )


def aggregate_city_flows(
    visits: DataFrame, min_visits: int = MIN_VISITS_FOR_HOME
) -> DataFrame:
    """Aggregate :func:`count_city_visits` output by visited city and home city.

    The home city is null for users with fewer than ``min_visits`` total visits.
    """
    most_visited_city = F.min(F.struct(-F.col("visits"), "state", "city"))
    home_cities = (
        visits.groupBy("user_id")
        .agg(most_visited_city.alias("home"), F.sum("visits").alias("visits"))
        .filter(F.col("visits") >= min_visits)
        .selectExpr("user_id", "home.state AS home_state", "home.city AS home_city")
    )
    total_city_visits = F.sum(F.sum("visits")).over(Window.partitionBy("state", "city"))
    return (
        visits.join(home_cities, "user_id", "left")
        .groupBy("state", "city", "home_state", "home_city")
        .agg(
            F.sum("visits").alias("visit_count"),
            F.count("*").alias("user_count"),
            (F.sum("visits") / total_city_visits).alias("share"),
            F.try_divide(F.sum("stars"), F.sum("ratings")).alias("mean_stars"),
        )
    )


def visitor_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's visits and ratings by customer home city."""
    tables = read_tables(spark, data_dir, "businesses", "reviews", "tips")
    return aggregate_city_flows(materialize(count_city_visits(*tables)))
