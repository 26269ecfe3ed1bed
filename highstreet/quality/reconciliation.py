"""Reconcile the values displayed on the site with report results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.enrichment import summarize_listings
from highstreet.features.reviews import has_valid_rating
from highstreet.operators.joins import filter_not_null
from highstreet.plans.reports import MIN_WEEKLY_HOURS
from highstreet.sources.tables import read_tables


def explain_eligibility(
    businesses: DataFrame,
    checkins: DataFrame,
    min_weekly_hours: float = MIN_WEEKLY_HOURS,
) -> DataFrame:
    """Return the first check-in report rule that each business fails, or ``eligible``."""
    checkin_flags = (
        filter_not_null(checkins, "business_id", "date")
        .select("business_id", F.lit(True).alias("has_checkins"))
        .distinct()
    )
    eligibility = (
        F.when(~F.col("has_categories"), "no_categories")
        .when(~F.col("has_attributes"), "no_attributes")
        .when(~F.col("has_hours"), "no_hours")
        .when(~F.col("has_open_row"), "not_open")
        .when(F.zeroifnull("total_business_hours") < min_weekly_hours, "short_hours")
        .when(F.isnull("has_checkins"), "no_checkins")
        .otherwise("eligible")
    )
    listing_summary = summarize_listings(businesses).join(
        checkin_flags, "business_id", "left"
    )
    return listing_summary.select("business_id", eligibility.alias("verdict"))


def compare_counters(
    entities: DataFrame, reviews: DataFrame, entity_type: str, shown_stars: str
) -> DataFrame:
    """Compare displayed and recomputed review counts and ratings for each business or user."""
    key = f"{entity_type}_id"
    displayed = (
        filter_not_null(entities, key)
        .groupBy(key)
        .agg(
            F.max("review_count").alias("shown_count"),
            F.max(shown_stars).alias("shown_stars"),
        )
    )
    recomputed = reviews.groupBy(key).agg(
        F.count_distinct("review_id").alias("held_count"),
        F.avg(F.when(has_valid_rating(), F.col("stars"))).alias("held_stars"),
    )
    recomputed_count = F.zeroifnull("held_count")
    return displayed.join(recomputed, key, "left").select(
        F.lit(entity_type).alias("entity_type"),
        F.col(key).alias("entity_id"),
        "shown_count",
        recomputed_count.alias("held_count"),
        (F.col("shown_count") - recomputed_count).alias("count_gap"),
        "shown_stars",
        "held_stars",
    )


def report_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rule, if any, excludes each business from the check-in report."""
    return explain_eligibility(*read_tables(spark, data_dir, "businesses", "checkins"))


def review_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile displayed business and user review counts and ratings with the reviews table."""
    businesses, users, reviews = read_tables(
        spark, data_dir, "businesses", "site_users", "reviews"
    )
    business_drift = compare_counters(
        businesses, reviews, "business", shown_stars="stars"
    )
    user_drift = compare_counters(users, reviews, "user", shown_stars="average_stars")
    return business_drift.unionByName(user_drift)
