"""Rating analytics: weighted averages, trends, review bursts and elite user comparisons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from highstreet.features.reviews import has_valid_rating
from highstreet.functions.lists import award_list, award_year
from highstreet.functions.times import month_index, month_start
from highstreet.operators.joins import filter_not_null
from highstreet.operators.timelines import sliding_counts
from highstreet.sources.scratch import MaterializedTable
from highstreet.sources.tables import read_table, read_tables

TRAILING_MONTHS = 3
BURST_DAYS = 2
MIN_BURST_REVIEWS = 5
PRIOR_RATERS = 10


def compute_weighted_ratings(
    reviews: DataFrame, prior_raters: float = PRIOR_RATERS
) -> DataFrame:
    """Compute the mean and Bayesian average per business, using each reviewer's latest rating.

    Each reviewer counts once per business, regardless of duplicates, edits or repeat reviews.
    ``weighted_stars`` adds ``prior_raters`` pseudo-ratings at the global mean, so a single
    five-star review does not outrank hundreds of good ones.
    """
    totals = (
        filter_not_null(reviews.filter(has_valid_rating()), "business_id", "user_id")
        .groupBy("business_id", "user_id")
        .agg(F.max(F.struct("date", "stars"))["stars"].alias("stars"))
        .groupBy("business_id")
        .agg(F.count("*").alias("rater_count"), F.sum("stars").alias("stars"))
    )
    total_stars = F.col("stars")
    rater_count = F.col("rater_count")
    totals = MaterializedTable(
        totals, site_mean=F.sum(total_stars) / F.sum(rater_count)
    )
    prior_stars = prior_raters * F.lit(totals.figures["site_mean"])
    return totals.rows.select(
        "business_id",
        rater_count,
        (total_stars / rater_count).alias("mean_stars"),
        ((total_stars + prior_stars) / (rater_count + prior_raters)).alias(
            "weighted_stars"
        ),
    )


def compute_rating_trends(
    reviews: DataFrame, trailing_months: int = TRAILING_MONTHS
) -> DataFrame:
    """Compute monthly, trailing and lifetime mean ratings per business and month.

    The windows run over monthly totals, so a business has one row per month regardless of its
    review volume.
    """
    lifetime_window = Window.partitionBy("business_id").orderBy("month")

    def mean_over(window: WindowSpec) -> Column:
        return F.sum("star_total").over(window) / F.sum("rating_count").over(window)

    return (
        filter_not_null(reviews.filter(has_valid_rating()), "business_id", "date")
        .groupBy("business_id", month_start(F.col("date")).alias("month_start"))
        .agg(F.count("*").alias("rating_count"), F.sum("stars").alias("star_total"))
        .withColumn("month", month_index("month_start"))
        .select(
            "business_id",
            "month_start",
            "rating_count",
            (F.col("star_total") / F.col("rating_count")).alias("mean_stars"),
            mean_over(lifetime_window.rangeBetween(1 - trailing_months, 0)).alias(
                "trailing_mean"
            ),
            mean_over(lifetime_window).alias("lifetime_mean"),
        )
    )


def find_bursts(
    reviews: DataFrame, days: int = BURST_DAYS, min_reviews: int = MIN_BURST_REVIEWS
) -> DataFrame:
    """Find the sliding window of ``days`` days with the most reviews for each business.

    Peaks below ``min_reviews`` are dropped. Reviews are deduplicated to their earliest timestamp,
    so edits and duplicates cannot create a burst.
    """
    event_counts = (
        filter_not_null(reviews, "review_id", "business_id", "date")
        .groupBy("business_id", "review_id")
        .agg(F.min("date").alias("at"))
        .groupBy("business_id", "at")
        .agg(F.count("*").alias("events"))
    )
    earliest_peak_end = F.min_by("at", F.struct(-F.col("before"), "at"))
    return (
        sliding_counts(event_counts, "business_id", days, include_start=True)
        .groupBy("business_id")
        .agg(
            earliest_peak_end.alias("peak_end"),
            F.max("before").alias("peak_reviews"),
            F.sum("events").alias("review_count"),
        )
        .filter(F.col("peak_reviews") >= min_reviews)
        .withColumn("peak_share", F.col("peak_reviews") / F.col("review_count"))
    )


def compare_elite_users(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate ratings and useful votes by year and the reviewer's elite status in that year.

    Reviews are pre-aggregated by user and year, reducing a hot key to a few rows before the join.
    """
    awards = (
        users.select("user_id", F.explode_outer(award_list("elite")).alias("piece"))
        .groupBy("user_id")
        .agg(F.collect_set(award_year(F.col("piece"))).alias("award_years"))
    )
    yearly_user_totals = (
        filter_not_null(reviews.filter(has_valid_rating()), "date")
        .groupBy("user_id", F.year("date").alias("review_year"))
        .agg(
            F.count("*").alias("ratings"),
            F.sum("stars").alias("stars"),
            F.count("useful").alias("voted_on"),
            F.sum("useful").alias("useful"),
        )
    )
    is_elite = F.array_contains("award_years", F.col("review_year"))
    return (
        yearly_user_totals.join(awards, "user_id")
        .groupBy("review_year", is_elite.alias("is_elite"))
        .agg(
            F.sum("ratings").alias("rating_count"),
            F.count("*").alias("reviewer_count"),
            (F.sum("stars") / F.sum("ratings")).alias("mean_stars"),
            F.try_divide(F.sum("useful"), F.sum("voted_on")).alias("mean_useful"),
        )
    )


def weighted_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's Bayesian average rating, counting each reviewer once."""
    return compute_weighted_ratings(read_table(spark, data_dir, "reviews"))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's monthly rating trend, with trailing and lifetime means."""
    return compute_rating_trends(read_table(spark, data_dir, "reviews"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect review bursts that could distort rankings, using each business's peak 48 hours."""
    return find_bursts(read_table(spark, data_dir, "reviews"))


def elite_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reviews from elite and non-elite users by year."""
    return compare_elite_users(*read_tables(spark, data_dir, "site_users", "reviews"))
