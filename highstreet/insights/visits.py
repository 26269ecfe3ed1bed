"""Check-in analytics: weekly peaks, visits outside opening hours, and activity around reviews."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.features.checkins import checkin_events
from highstreet.features.opening_hours import explode_opening_hours
from highstreet.functions.hours import minutes_forward
from highstreet.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_WEEK,
    extract_timestamps,
    minute_of_week,
)
from highstreet.operators.joins import skew_join, filter_not_null
from highstreet.operators.timelines import sliding_counts, with_latest_event
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_for_parsing, read_table

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
DAYS_AROUND_REVIEW = 30


def count_checkins_by_weekday_hour(checkins: DataFrame) -> DataFrame:
    """Count check-ins by weekday and hour (at most 168 rows per business) and flag the peak."""
    checkin_count = F.col("check_in_count")
    rank_window = Window.partitionBy("business_id").orderBy(
        checkin_count.desc(), "weekday_number", "hour_of_day"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        checkin_events(checkins)
        .groupBy(
            "business_id",
            (F.weekday("checked_in_at") + 1).alias("weekday_number"),
            F.hour("checked_in_at").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("check_in_count"))
        .withColumns(
            {
                "share": checkin_count / F.sum(checkin_count).over(total_window),
                "is_peak": F.row_number().over(rank_window) == 1,
            }
        )
    )


def build_weekly_opening_intervals(businesses: DataFrame) -> DataFrame:
    """Build each business's ``openings`` array of (start minute of the week, duration) intervals.

    An interval whose end is not after its start wraps into the next day, so equal times mean 24
    hours. Only the longest interval per start minute is kept, which bounds the array size.
    """
    weekday = F.array_position(F.lit(WEEKDAYS), F.col("day_name")) - 1
    duration = minutes_forward(F.col("start") + 1, F.col("end")) + 1
    intervals = filter_not_null(
        explode_opening_hours(businesses), "business_id", "start", "end"
    )
    return (
        intervals.filter(weekday >= 0)
        .groupBy(
            "business_id", (weekday * MINUTES_PER_DAY + F.col("start")).alias("opens")
        )
        .agg(F.max(duration).alias("length"))
        .groupBy("business_id")
        .agg(F.collect_list(F.struct("opens", "length")).alias("openings"))
    )


def count_checkins_outside_hours(
    businesses: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Count total and out-of-hours check-ins for each business with opening hours.

    Check-in lists are joined and counted without exploding, to avoid shuffling a row per check-in.
    """

    def is_outside_hours(minute: Column) -> Column:
        return ~F.exists(
            "openings",
            lambda interval: F.pmod(minute - interval["opens"], MINUTES_PER_WEEK)
            < interval["length"],
        )

    checkin_minutes = F.transform(
        F.array_compact(extract_timestamps("date")), minute_of_week
    )
    return (
        skew_join(
            filter_not_null(checkins, "date"),
            build_weekly_opening_intervals(businesses),
            "business_id",
        )
        .withColumn("minutes", checkin_minutes)
        .groupBy("business_id")
        .agg(
            F.sum(F.size("minutes")).alias("check_in_count"),
            F.sum(F.size(F.filter("minutes", is_outside_hours))).alias("outside_count"),
        )
        .filter("check_in_count > 0")
        .withColumn("outside_share", F.col("outside_count") / F.col("check_in_count"))
    )


def count_checkins_around_reviews(
    reviews: DataFrame, checkins: DataFrame, days: int = DAYS_AROUND_REVIEW
) -> DataFrame:
    """Return the business's latest check-in as of each review, and counts before and after it."""
    review_events = filter_not_null(reviews, "review_id", "business_id", "date").select(
        "review_id", "business_id", F.col("date").alias("at")
    )
    timeline = materialize(
        checkin_events(checkins)
        .withColumnRenamed("checked_in_at", "at")
        .withColumn("is_asked", F.lit(False))
        .unionByName(
            review_events.select("business_id", "at", F.lit(True).alias("is_asked"))
        )
        .groupBy("business_id", "at")
        .agg(
            F.count_if(~F.col("is_asked")).alias("events"),
            F.max("is_asked").alias("is_asked"),
        )
    )
    window_counts = sliding_counts(
        timeline, "business_id", days, look_ahead=True
    ).filter("is_asked")
    checkin_metrics = with_latest_event(window_counts, timeline, "business_id", days)
    return skew_join(
        review_events.distinct(), checkin_metrics, ["business_id", "at"]
    ).selectExpr(
        "review_id",
        "business_id",
        "at AS reviewed_at",
        "latest AS previous_check_in",
        "before AS before_count",
        "after AS after_count",
    )


def checkin_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each business's weekly check-in distribution and flag its peak hour."""
    return count_checkins_by_weekday_hour(read_for_parsing(spark, data_dir, "checkins"))


def checkins_outside_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale opening hours by counting the check-ins that fall outside them."""
    businesses = read_for_parsing(spark, data_dir, "businesses")
    return count_checkins_outside_hours(
        businesses, read_for_parsing(spark, data_dir, "checkins")
    )


def checkins_around_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest check-in as of each review and count check-ins 30 days before and after."""
    reviews = read_table(spark, data_dir, "reviews")
    return count_checkins_around_reviews(
        reviews, read_for_parsing(spark, data_dir, "checkins")
    )
