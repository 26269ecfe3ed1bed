"""Daily and weekly business opening hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.listings import filter_categorized
from highstreet.functions.hours import (
    clock_minutes,
    format_clock,
    minutes_apart,
    minutes_forward,
    split_time_range,
)
from highstreet.sources.tables import read_table


def explode_opening_hours(listings: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``hours`` into ``day_name``, ``start`` and ``end`` (minutes since midnight).

    Malformed or missing times become null. With ``keep_empty``, a listing with no entries is kept
    as a single row with a null ``day_name``.
    """
    explode = F.explode_outer if keep_empty else F.explode
    start, end = split_time_range("range_text")
    return (
        listings.select("*", explode("hours").alias("day_name", "range_text"))
        .withColumns({"start": start, "end": end})
        .withColumns({name: clock_minutes(F.col(name)) for name in ("start", "end")})
        .drop("hours", "range_text")
    )


def total_business_hours() -> Column:
    """Sum :func:`explode_opening_hours` ranges into reported hours; null if no range is valid."""
    minutes = minutes_apart(F.col("start"), F.col("end"))
    return (F.sum(minutes) / 60).alias("total_business_hours")


def compute_daily_hours(businesses: DataFrame) -> DataFrame:
    """Return the start, end and duration of each time range in the categorized listings."""
    start, end = F.col("start"), F.col("end")
    return explode_opening_hours(filter_categorized(businesses)).select(
        "business_id",
        "day_name",
        format_clock(start).alias("start_time"),
        format_clock(end).alias("end_time"),
        (minutes_apart(start, end) / 60).alias("duration_hours"),
    )


def compute_weekly_hours(businesses: DataFrame) -> DataFrame:
    """Sum hours per business, both as reported and with overnight ranges wrapped past midnight."""
    wrapped_minutes = minutes_forward(F.col("start"), F.col("end"))
    return (
        explode_opening_hours(filter_categorized(businesses))
        .groupBy("business_id")
        .agg(
            F.count(wrapped_minutes).alias("valid_ranges"),
            F.count_if(wrapped_minutes.isNull()).alias("malformed_ranges"),
            total_business_hours(),
            (F.sum(wrapped_minutes) / 60).alias("wrapped_hours"),
        )
    )


def opening_hours_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening time, closing time and hours open per business and day."""
    return compute_daily_hours(read_table(spark, data_dir, "businesses"))


def weekly_business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weekly opening hours of each business and count its malformed ranges."""
    return compute_weekly_hours(read_table(spark, data_dir, "businesses"))
