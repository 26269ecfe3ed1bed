"""The three ranked reports.

They are published as headerless CSV, so column order is part of the output contract.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.checkins import summarize_checkins
from highstreet.features.enrichment import get_complete_businesses
from highstreet.features.listings import filter_categorized, is_open
from highstreet.features.reviews import ranking_score, score_authors, score_businesses
from highstreet.features.users import profile_users
from highstreet.operators.ranking import descending_score_order, top_k, top_k_per_group
from highstreet.sources.csv_files import read_csv, write_csv
from highstreet.sources.scratch import checkpoint, make_scratch_path
from highstreet.sources.tables import read_tables

TOP_USERS = 50
TOP_BUSINESSES = 20
MIN_WEEKLY_HOURS = 40


def best_connected_users(
    users: DataFrame, reviews: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` user rows by friend count, among users with at least one review.

    A user id can occupy at most ``k`` positions, so only its top ``k`` rows are joined.
    """
    profiles = profile_users(users)
    friend_count = F.col("friends_number")
    candidates = top_k_per_group(
        profiles, ["user_id"], descending_score_order(profiles, friend_count), k
    )
    scores = score_authors(reviews).select(
        "user_id", "total_review_counts", "total_rate_value_received"
    )
    return top_k(candidates.drop("position").join(scores, "user_id"), friend_count, k)


def most_visited_businesses(
    businesses: DataFrame,
    checkins: DataFrame,
    k: int = TOP_BUSINESSES,
    min_weekly_hours: float = MIN_WEEKLY_HOURS,
) -> DataFrame:
    """Return the top ``k`` open, complete listings meeting ``min_weekly_hours``, by check-ins."""
    metrics = (
        get_complete_businesses(businesses)
        .filter(
            F.col("has_open_row") & (F.col("total_business_hours") >= min_weekly_hours)
        )
        .select("business_id", "total_business_hours")
        .join(summarize_checkins(checkins), "business_id")
    )
    return _get_top_listings(
        businesses.filter(is_open()), metrics, F.col("check_in_count"), k
    )


def best_reviewed_businesses(
    businesses: DataFrame, reviews: DataFrame, k: int = TOP_BUSINESSES
) -> DataFrame:
    """Return the top ``k`` complete listings, open or not, scored by reviews, stars and votes."""
    metrics = (
        get_complete_businesses(businesses)
        .join(score_businesses(reviews), "business_id")
        .select(
            "business_id",
            "total_business_hours",
            "total_users_reviewed",
            "total_rate_value_received",
        )
    )
    return _get_top_listings(businesses, metrics, ranking_score(), k)


def _get_top_listings(
    listings: DataFrame, metrics: DataFrame, score: Column, k: int
) -> DataFrame:
    """Return the top ``k`` listing rows by ranking business ids before the join.

    Every id in ``metrics`` has a listing row and ties are broken by lowest id, so the top ``k``
    rows belong to the top ``k`` ids. Only those ids are broadcast; the listings are never shuffled.
    """
    top_metrics = F.broadcast(top_k(metrics, score, k))
    listing_details = filter_categorized(listings).select(
        "business_id", "name", "state", "city", "is_open"
    )
    return top_k(listing_details.join(top_metrics, "business_id"), score, k)


@dataclass(frozen=True)
class Report:
    """A report definition: its CSV output folder, schema and ranking logic."""

    folder: str
    columns: str
    tables: tuple[str, ...]
    rank: Callable[..., DataFrame]
    ranked_by: str

    def write(self, rows: DataFrame, root: str) -> None:
        """Write the ranked rows in order, overwriting the existing report under ``root``."""
        write_csv(rows, f"{root}/{self.folder}")

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the report under ``root`` in rank order."""
        return read_csv(spark, f"{root}/{self.folder}", self.columns, keep_empty=True)

    def standings(self, spark: SparkSession, root: str) -> DataFrame:
        """Return each record's position, id and score.

        Positions rely on the report being a single file that is read in order.
        """
        records = self.read(spark, root)
        return records.select(
            F.lit(self.folder).alias("report"),
            (F.monotonically_increasing_id() + 1).cast("int").alias("position"),
            records[0].alias("entity_id"),
            F.expr(self.ranked_by).cast("double").alias("ranked_by"),
        )


_LISTING_COLUMNS = (
    "business_id string, name string, state string, city string, is_open int,"
    " total_business_hours double"
)
USER_REPORT = Report(
    folder="top50_users_friends_number.csv",
    columns=(
        "user_id string, name string, member_since string, friends_number int, fans int,"
        " total_rate_value_sent bigint, total_compliment_received bigint,"
        " total_review_counts bigint, total_rate_value_received double"
    ),
    tables=("site_users", "reviews"),
    rank=best_connected_users,
    ranked_by="friends_number",
)
CHECKIN_REPORT = Report(
    folder="top20_best_checkin_business.csv",
    columns=(
        f"{_LISTING_COLUMNS}, check_in_count bigint, latest_checkout string, first_checkout string"
    ),
    tables=("businesses", "checkins"),
    rank=most_visited_businesses,
    ranked_by="check_in_count",
)
REVIEW_REPORT = Report(
    folder="top20_business_good_reviewed.csv",
    columns=f"{_LISTING_COLUMNS}, total_users_reviewed bigint, total_rate_value_received double",
    tables=("businesses", "reviews"),
    rank=best_reviewed_businesses,
    ranked_by="total_users_reviewed + total_rate_value_received",
)
REPORTS = (USER_REPORT, CHECKIN_REPORT, REVIEW_REPORT)


def read_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Return the union of :meth:`Report.standings` for all three reports under ``root``."""
    return reduce(
        DataFrame.unionByName, (report.standings(spark, root) for report in REPORTS)
    )


def top_users_by_friends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the report on the 50 reviewers with the most friends."""
    return _write_from_tables(USER_REPORT, spark, data_dir, output_dir)


def top_businesses_by_checkins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the report on the 20 most visited businesses open 40+ hours a week."""
    return _write_from_tables(CHECKIN_REPORT, spark, data_dir, output_dir)


def top_businesses_by_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the report on the 20 businesses with the most reviews, stars and votes."""
    return _write_from_tables(REVIEW_REPORT, spark, data_dir, output_dir)


def _write_from_tables(
    report: Report, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    ranked_df = checkpoint(report.rank(*read_tables(spark, data_dir, *report.tables)))
    report.write(ranked_df, output_dir or make_scratch_path(spark, "reports"))
    return ranked_df
