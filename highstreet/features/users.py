"""User account features: friends, votes, compliments and awards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.lists import award_list, award_year, name_count
from highstreet.functions.numbers import sum_counters
from highstreet.operators.joins import filter_not_null
from highstreet.sources.schemas import COMPLIMENT_COLUMNS, VOTE_COLUMNS
from highstreet.sources.tables import read_table

# Sentinel friend count used in the user report when the friend list is null.
UNKNOWN_FRIEND_COUNT = -1


def engagement_measures() -> dict[str, Column]:
    """Return per-row engagement metrics, keyed by name. Each is null if any of its inputs is null.

    The friend count is the number of split tokens, so an empty string and the literal ``None``
    both count as one.
    """
    return {
        "friends_number": name_count(F.col("friends")),
        "fans": F.col("fans"),
        "total_rate_value_sent": sum_counters(VOTE_COLUMNS),
        "total_compliment_received": sum_counters(COMPLIMENT_COLUMNS),
    }


def profile_users(users: DataFrame) -> DataFrame:
    """Return each account row with its :func:`engagement_measures`."""
    measures = [measure.alias(name) for name, measure in engagement_measures().items()]
    profiles = users.select("user_id", "name", "member_since", *measures)
    return profiles.fillna({"friends_number": UNKNOWN_FRIEND_COUNT})


def award_years(users: DataFrame) -> DataFrame:
    """Return one row per user and distinct award list entry, with the parsed year if valid."""
    return (
        filter_not_null(users, "user_id", "elite")
        .select("user_id", F.explode(award_list("elite")).alias("elite_piece"))
        .filter("elite_piece != ''")
        .distinct()
        .withColumn("elite_year", award_year(F.col("elite_piece")))
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of friends, votes sent and compliments received for each account."""
    return profile_users(read_table(spark, data_dir, "site_users"))


def user_elite_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's award years, including entries that are not valid years."""
    return award_years(read_table(spark, data_dir, "site_users"))
