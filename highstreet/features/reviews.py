"""Review scores: star and vote totals per business and per author."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.sources.schemas import VOTE_COLUMNS
from highstreet.sources.tables import read_table

MEASURES = ("stars", *VOTE_COLUMNS)
MIN_RATING = 1
MAX_RATING = 5

_UNIQUE_METADATA_KEY = "highstreet.unique"
_PREAGGREGATED_COUNT_COLUMN = "subtotalled_reviews"


def has_valid_rating() -> Column:
    """Return whether a review's star rating is within the valid range."""
    return F.col("stars").between(MIN_RATING, MAX_RATING)


def measure_totals() -> list[Column]:
    """Return the sums ``total_stars``, ``total_useful``, ``total_funny`` and ``total_cool``."""
    return [F.sum(name).alias(f"total_{name}") for name in MEASURES]


def sum_measures(expr_fn: Callable[[str], Column]) -> Column:
    """Sum ``expr_fn(name)`` over stars and the three vote columns; null if any term is null."""
    return reduce(add, map(expr_fn, MEASURES))


def total_stars_and_votes() -> Column:
    """Sum all stars and votes; null if any of the four columns is entirely null in the group."""
    return sum_measures(F.sum).alias("total_rate_value_received")


def ranking_score() -> Column:
    """Return the business ranking score: review count plus total stars and votes received."""
    return F.col("total_users_reviewed") + F.col("total_rate_value_received")


def score_authors(reviews: DataFrame) -> DataFrame:
    """Per user, count rows with a non-null review id and sum stars and votes over all rows."""
    return reviews.groupBy("user_id").agg(
        _review_count(reviews).alias("total_review_counts"),
        *measure_totals(),
        total_stars_and_votes(),
    )


def mark_ids_unique(reviews: DataFrame) -> DataFrame:
    """Mark ``review_id`` as unique in the column metadata, for rows that will be scored as is.

    Uniqueness is not validated; the caller must guarantee it.
    """
    return reviews.withMetadata("review_id", {_UNIQUE_METADATA_KEY: True})


def preaggregate_reviews(reviews: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate reviews with unique ids to one row per key, preserving the resulting scores."""
    sums = (F.sum(name).alias(name) for name in MEASURES)
    return reviews.groupBy(*keys).agg(
        F.count("review_id").alias(_PREAGGREGATED_COUNT_COLUMN), *sums
    )


def _review_count(reviews: DataFrame, distinct: bool = False) -> Column:
    if _PREAGGREGATED_COUNT_COLUMN in reviews.columns:
        return F.sum(_PREAGGREGATED_COUNT_COLUMN)
    if distinct and not reviews.schema["review_id"].metadata.get(_UNIQUE_METADATA_KEY):
        return F.count_distinct("review_id")
    return F.count("review_id")


def score_businesses(reviews: DataFrame) -> DataFrame:
    """Per business, count distinct reviews and sum stars and votes over all rows.

    ``total_users_reviewed`` counts review ids; the name is kept for report consumers. The distinct
    count first shuffles by business and review, which spreads a hot business key across all tasks.
    Reviews marked with :func:`mark_ids_unique` are counted map-side and skip that shuffle.
    """
    return reviews.groupBy("business_id").agg(
        _review_count(reviews, distinct=True).alias("total_users_reviewed"),
        *measure_totals(),
        total_stars_and_votes(),
    )


def user_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every author by the stars they gave and the votes their reviews received."""
    return score_authors(read_table(spark, data_dir, "reviews"))


def business_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every business by its distinct review count and total stars and votes."""
    return score_businesses(read_table(spark, data_dir, "reviews"))
