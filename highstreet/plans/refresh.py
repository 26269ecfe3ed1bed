"""Refresh the reports between full exports, using tables updated incrementally from deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.reviews import mark_ids_unique
from highstreet.feed.checkin_log import CheckinLog
from highstreet.feed.upserts import CurrentBusinesses, CurrentReviews, CurrentUsers
from highstreet.feed.validity import VALIDITY_COLUMNS
from highstreet.plans.daily import write_reports
from highstreet.plans.reports import read_rankings
from highstreet.session import run_concurrently
from highstreet.sources.scratch import make_scratch_path


def refresh_tables(
    spark: SparkSession,
    store_path: str,
    data_dir: str,
    until: date = date.max,
    since: date | None = None,
) -> dict[str, DataFrame]:
    """Merge the deliveries through ``until`` into the tables under ``store_path``.

    Returns the tables keyed by name. Check-ins are returned as single-timestamp lists to match the
    reports' input format. With ``since``, the tables include the rows valid on any day from that
    date onward, along with their ``VALIDITY_COLUMNS``.
    """
    stored_tables = {
        "businesses": CurrentBusinesses(spark, store_path),
        "site_users": CurrentUsers(spark, store_path),
        "reviews": CurrentReviews(spark, store_path),
        "checkins": CheckinLog(spark, store_path),
    }
    merge_targets = list(stored_tables.values())
    merged_dfs = run_concurrently(
        spark, lambda table: table.refresh(data_dir, until, since), merge_targets
    )
    tables = dict(zip(stored_tables, merged_dfs))
    validity_columns = VALIDITY_COLUMNS if since else ()
    checkin_list = F.col("checked_in_at").cast("string").alias("date")
    return tables | {
        "reviews": mark_ids_unique(tables["reviews"]),
        "checkins": tables["checkins"].select(
            "business_id", checkin_list, *validity_columns
        ),
    }


def refresh_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the deliveries, write the three reports from the merged tables, and return rankings.

    Unlike in the reports built from a raw export, reviews and check-ins are deduplicated.
    """
    root = output_dir or make_scratch_path(spark, "store")
    write_reports(spark, refresh_tables(spark, root, data_dir), root)
    return read_rankings(spark, root)
