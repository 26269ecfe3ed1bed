"""Single-pass approximate profiling with fixed-size sketches. Only the sketches are shuffled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.users import engagement_measures
from highstreet.functions.sketches import distinct_sketch
from highstreet.operators.joins import filter_not_null
from highstreet.operators.summaries import aggregate_to_rows
from highstreet.sources.schemas import DATASETS
from highstreet.sources.tables import read_table

PERCENTILES = (25, 50, 75, 90, 95, 99)
HEAVY_HITTER_SHARE = 0.002

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Counters per potential heavy hitter. Keeps the count error below a fifth of the threshold share.
_COUNTERS_PER_HEAVY_HITTER = 20


def profile_ids(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each ID column."""
    profiles = [
        F.struct(
            F.lit(table).alias("source_table"),
            F.lit(column).alias("source_column"),
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(column)).alias("null_rows"),
            F.hll_sketch_estimate(distinct_sketch(F.col(column))).alias(
                "approx_distinct"
            ),
        )
        for column in columns
    ]
    return aggregate_to_rows(df, profiles)


def estimate_engagement_quantiles(
    users: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one row per engagement metric and percentile, omitting all-null metrics."""
    metrics = {
        name: metric.cast("bigint") for name, metric in engagement_measures().items()
    }
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias("values"),
        )
        for name in metrics
    ]
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return (
        aggregate_to_rows(
            filter_not_null(users, "user_id").withColumns(metrics), summaries
        )
        .select("*", F.explode(by_percentile).alias("percentile", "approx_value"))
        .select("metric", "percentile", "value_count", "approx_value")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return values in at least ``min_share`` of a column's non-null rows, with estimated counts.

    The cutoff is 75% of ``min_share``, leaving a margin larger than the sketch error on each side:
    no heavy hitter is missed, and no value below half of ``min_share`` is reported.
    """
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(_COUNTERS_PER_HEAVY_HITTER / min_share)
    summaries = [
        F.struct(
            F.lit(column).alias("source_column"),
            F.count(column).alias("filled_rows"),
            F.expr(f"approx_top_k(`{column}`, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        for column in columns
    ]
    return (
        aggregate_to_rows(df, summaries)
        .select(
            "source_column",
            F.inline("frequent").alias("entity_id", "approx_rows"),
            "filled_rows",
        )
        .filter(F.isnotnull("entity_id"))
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("filled_rows"))
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every ID column of the five datasets, estimating the distinct counts."""
    profiles = [
        profile_ids(
            read_table(spark, data_dir, dataset.table), dataset.table, dataset.ids
        )
        for dataset in DATASETS
    ]
    return reduce(DataFrame.unionByName, profiles)


def approx_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of friends, fans, votes and compliments per user."""
    return estimate_engagement_quantiles(read_table(spark, data_dir, "site_users"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the businesses and authors that account for at least 0.2% of the reviews."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "reviews"), ["business_id", "user_id"]
    )
