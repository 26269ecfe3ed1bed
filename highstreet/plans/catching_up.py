"""Backfill missed daily runs with point-in-time reports for each delivery day."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.features.checkins import summarize_checkins
from highstreet.features.reviews import preaggregate_reviews
from highstreet.feed.validity import (
    VALIDITY_COLUMNS,
    mark_always_valid,
    filter_valid_on,
)
from highstreet.operators.joins import filter_not_null
from highstreet.plans.daily import REPORTED_BUSINESS_COLUMNS, write_reports
from highstreet.plans.refresh import refresh_tables
from highstreet.plans.reports import read_rankings
from highstreet.session import run_concurrently
from highstreet.sources.files import list_names, move
from highstreet.sources.leases import sole_writer
from highstreet.sources.scratch import materialize, make_scratch_path, make_unique_name
from highstreet.sources.tables import create_empty_df, read_table

_RANKINGS_SCHEMA = "report string, position int, entity_id string, ranked_by double, run_date date, run int"

logger = logging.getLogger(__name__)


def list_published_days(spark: SparkSession, root: str) -> list[date]:
    """Return the dates with published reports under ``<root>/days``, in order."""
    return [date.fromisoformat(name) for name in list_names(spark, f"{root}/days")]


def catch_up(spark: SparkSession, root: str, data_dir: str) -> None:
    """Publish reports for every unpublished delivery day, oldest first.

    Deliveries for those days are merged in one batch into the tables under ``<root>/store``.
    Each day's directory is published with a single rename and is then immutable, so an interrupted
    run is safe to retry; tables it advanced past the first unpublished day are reloaded.
    A concurrent run on the same root raises without making changes.
    """
    with sole_writer(spark, root):
        deliveries = read_table(spark, data_dir, "feed_lines").select("delivered_at")
        days = {
            day
            for (day,) in deliveries.selectExpr("date(delivered_at)")
            .distinct()
            .collect()
        }
        unpublished_days = sorted(days.difference(list_published_days(spark, root)))
        for day, inputs in _load_inputs_by_day(
            spark, f"{root}/store", data_dir, unpublished_days
        ).items():
            staging_path = f"{root}/_drafts/{make_unique_name(str(day))}"
            write_reports(spark, inputs, staging_path)
            move(spark, staging_path, f"{root}/days/{day}")
            logger.info("published the reports of %s", day)


def _load_inputs_by_day(
    spark: SparkSession, store: str, data_dir: str, days: list[date]
) -> dict[date, dict[str, DataFrame]]:
    """Return each day's report inputs, keyed by table name.

    For multiple days, reviews and check-ins are pre-aggregated by validity interval and reused.
    Each review is aggregated once by author and once by business. The other id is null in each
    aggregate row, so a report only joins to rows at its own grain.
    """
    if len(days) < 2:
        return {day: refresh_tables(spark, store, data_dir, day) for day in days}
    tables = refresh_tables(spark, store, data_dir, until=days[-1], since=days[0])
    shared_dfs = [
        tables["businesses"].select(
            *REPORTED_BUSINESS_COLUMNS.split(), *VALIDITY_COLUMNS
        ),
        tables["site_users"],
        _subtotal_checkins(tables["checkins"]),
        preaggregate_reviews(
            filter_not_null(tables["reviews"], "user_id"), "user_id", *VALIDITY_COLUMNS
        ),
        preaggregate_reviews(
            filter_not_null(tables["reviews"], "business_id"),
            "business_id",
            *VALIDITY_COLUMNS,
        ),
    ]
    businesses, users, checkins, by_author, by_business = run_concurrently(
        spark, materialize, shared_dfs
    )
    reviews = by_author.unionByName(by_business, allowMissingColumns=True)
    history_tables = {
        "businesses": businesses,
        "site_users": users,
        "checkins": checkins,
        "reviews": reviews,
    }
    return {
        day: {name: filter_valid_on(df, day) for name, df in history_tables.items()}
        for day in days
    }


def _subtotal_checkins(checkins: DataFrame) -> DataFrame:
    """Pre-aggregate check-ins by business and validity interval.

    The aggregation sorts its input, so the many always-valid rows are aggregated separately,
    without the validity columns.
    """
    is_always_valid = F.isnull("valid_from") & F.isnull("valid_to")
    baseline_totals = summarize_checkins(checkins.filter(is_always_valid))
    incremental_totals = summarize_checkins(
        checkins.filter(~is_always_valid), *VALIDITY_COLUMNS
    )
    return mark_always_valid(baseline_totals).unionByName(incremental_totals)


def read_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Read all published rankings, adding each id's best ``previous_position`` in the prior run."""
    daily_rankings = (
        read_rankings(spark, f"{root}/days/{day}").select(
            "*", F.lit(day), F.lit(run_index)
        )
        for run_index, day in enumerate(list_published_days(spark, root))
    )
    rankings = reduce(
        DataFrame.union, daily_rankings, create_empty_df(spark, _RANKINGS_SCHEMA)
    )
    previous_run_window = (
        Window.partitionBy("report", "entity_id").orderBy("run").rangeBetween(-1, -1)
    )
    previous_position = F.when(
        F.isnotnull("entity_id"), F.min("position").over(previous_run_window)
    )
    return rankings.withColumn("previous_position", previous_position).select(
        "run_date", "report", "position", "entity_id", "ranked_by", "previous_position"
    )


def backfill_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish reports for every missed delivery day and return the rank history."""
    root = output_dir or make_scratch_path(spark, "catch-up")
    catch_up(spark, root, data_dir)
    return read_rank_history(spark, root)
