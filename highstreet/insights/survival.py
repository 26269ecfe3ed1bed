"""Kaplan-Meier survival analysis, treating businesses that are still open as right-censored."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.features.checkins import checkin_events
from highstreet.features.listings import get_business_categories
from highstreet.functions.times import month_index
from highstreet.operators.joins import filter_not_null
from highstreet.sources.scratch import MaterializedTable
from highstreet.sources.tables import read_for_parsing, read_tables


def compute_business_lifetimes(
    businesses: DataFrame, reviews: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Compute ``is_closed`` and ``months_active`` per business with activity and a valid open flag.

    A closed business's lifetime ends at its last activity. An open business is censored at the
    latest activity across businesses. A business is closed if any of its rows marks it closed.
    """
    activity = reviews.select("business_id", "date").union(
        tips.select("business_id", "date")
    )
    month = month_index("date")
    activity_ranges = (
        filter_not_null(activity.union(checkin_events(checkins)), "date")
        .groupBy("business_id")
        .agg(F.min(month).alias("first"), F.max(month).alias("last"))
    )
    open_flags = businesses.filter("is_open IN (0, 1)").groupBy("business_id")
    lifetimes = MaterializedTable(
        open_flags.agg((F.min("is_open") == 0).alias("is_closed")).join(
            activity_ranges, "business_id"
        ),
        latest=F.max("last"),
    )
    end_month = F.when(F.col("is_closed"), F.col("last")).otherwise(
        lifetimes.figures["latest"]
    )
    return lifetimes.rows.withColumn("months_active", end_month - F.col("first")).drop(
        "first", "last"
    )


def estimate_survival_by_category(
    lifetimes: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve per category.

    The windows run over one aggregated row per month rather than over individual businesses.
    """
    duration_window = Window.partitionBy("category").orderBy("months_active")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    at_risk = F.sum(F.col("closed_count") + F.col("open_count")).over(at_risk_window)
    return (
        get_business_categories(businesses)
        .join(lifetimes, "business_id")
        .groupBy("category", "months_active")
        .agg(
            F.count_if("is_closed").alias("closed_count"),
            F.count_if(~F.col("is_closed")).alias("open_count"),
        )
        .select(
            "category",
            "months_active",
            at_risk.alias("at_risk"),
            "closed_count",
            "open_count",
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - closed_count / at_risk")).over(duration_window),
        )
    )


def business_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate business survival rates by category and months active."""
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    checkins = read_for_parsing(spark, data_dir, "checkins")
    return estimate_survival_by_category(
        compute_business_lifetimes(businesses, reviews, tips, checkins), businesses
    )
