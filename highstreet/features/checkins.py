"""Check-in features. The source has one delimited list of timestamps per business."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.lists import time_list
from highstreet.functions.times import extract_timestamps
from highstreet.operators.joins import filter_not_null
from highstreet.operators.ranking import number_rows
from highstreet.sources.tables import read_table


def summarize_checkins(checkins: DataFrame, *group_cols: str) -> DataFrame:
    """Return the count and lexicographic max and min of check-in entries per business.

    Malformed entries are included, as in the reports. Each list is aggregated map-side, so the
    shuffle has one row per list rather than one per check-in. Also supports streaming DataFrames.

    Passing extra ``group_cols`` yields partial aggregates, which can be passed back in as
    ``checkins`` to roll them up.
    """
    is_raw = "date" in checkins.columns
    partial_aggs = (
        _summarize_checkin_lists(checkins, *group_cols) if is_raw else checkins
    )
    return partial_aggs.groupBy("business_id", *group_cols).agg(
        F.sum("check_in_count").alias("check_in_count"),
        F.max("latest_checkout").alias("latest_checkout"),
        F.min("first_checkout").alias("first_checkout"),
    )


def _summarize_checkin_lists(checkins: DataFrame, *extra_cols: str) -> DataFrame:
    return (
        filter_not_null(checkins, "date")
        .select("business_id", *extra_cols, time_list("date").alias("pieces"))
        .select(
            "business_id",
            *extra_cols,
            F.size("pieces").alias("check_in_count"),
            F.array_max("pieces").alias("latest_checkout"),
            F.array_min("pieces").alias("first_checkout"),
        )
    )


def checkin_events(checkins: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a (``business_id``, ``checked_in_at``) row per valid check-in, keeping duplicates."""
    events = filter_not_null(checkins, "business_id", "date").select(
        "business_id",
        F.explode(extract_timestamps("date")).alias("checked_in_at"),
        *extra_cols,
    )
    return filter_not_null(events, "checked_in_at")


def rank_by_checkins(checkins: DataFrame) -> DataFrame:
    """Return :func:`summarize_checkins` with each business's ``position`` by check-in count."""
    order_by = [F.desc("check_in_count"), F.asc_nulls_last("business_id")]
    return number_rows(summarize_checkins(checkins), order_by)


def checkin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's check-in count, first and latest check-in, and overall rank."""
    return rank_by_checkins(read_table(spark, data_dir, "checkins"))
