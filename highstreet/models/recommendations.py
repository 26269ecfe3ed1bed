"""Recommend open businesses that a user has not reviewed but is likely to.

Users review businesses where they live and travel. The score is the number of businesses a user
has reviewed in a city times the candidate's share of that city's recency-weighted reviews. A global
market of all businesses is the fallback for users with too few candidates in their own cities.

The ranking within a market is the same for every user, so the exact top k can be computed from the
top-ranked businesses of each user's markets, without scoring every user-business pair.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.listings import get_business_cities, get_open_business_ids
from highstreet.models.training import HOLDOUT_START_DATE, dated_before
from highstreet.operators.joins import skew_join, filter_not_null
from highstreet.operators.ranking import join_leading, top_k_per_group
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_tables
from highstreet.sources.versions import new_version

NUM_RECOMMENDATIONS = 10
HALF_LIFE_DAYS = 365

_GLOBAL_SCOPE = "everywhere"
# Smoothing term that prevents inflated scores for businesses in very small markets.
_PRIOR_POPULARITY = 20


def recommend(
    reviews: DataFrame,
    businesses: DataFrame,
    as_of: date = HOLDOUT_START_DATE,
    k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top ``k`` recommendations for each user with a review before ``as_of``."""
    history = materialize(
        filter_not_null(reviews.filter(dated_before(as_of)), "user_id", "business_id")
        .groupBy("user_id", "business_id")
        .agg(F.datediff(F.lit(as_of), F.max("date").cast("date")).alias("age_days"))
    )
    catalogue = materialize(_build_catalogue(history, businesses))
    markets = F.explode(F.array("city", F.lit(_GLOBAL_SCOPE)))
    listings = catalogue.filter("is_open").select(
        markets.alias("market"), "business_id", "appeal"
    )
    market_totals = listings.groupBy("market").agg(
        F.sum("appeal").alias("market_appeal")
    )
    user_visits = (
        skew_join(history, catalogue, "business_id")
        .select("user_id", markets.alias("market"))
        .groupBy("user_id", "market")
        .agg(F.count("*").alias("visits"))
    )

    candidates = join_leading(
        skew_join(user_visits, market_totals, "market"),
        listings,
        ["market"],
        order=[F.desc("appeal"), "business_id"],
        depth=F.col("visits") + k,
    )
    weight = F.when(F.col("market") == _GLOBAL_SCOPE, 1).otherwise(F.col("visits"))
    score = (
        weight
        * F.col("appeal").cast("double")
        / (F.col("market_appeal") + _PRIOR_POPULARITY)
    )
    unreviewed = (
        candidates.groupBy("user_id", "business_id")
        .agg(F.max(score).alias("score"))
        .join(history, ["user_id", "business_id"], "left_anti")
    )
    recommendations = top_k_per_group(
        unreviewed, ["user_id"], [F.desc("score"), "business_id"], k
    )
    return recommendations.select("user_id", "position", "business_id", "score")


def _build_catalogue(history: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``city``, ``is_open`` and time-decayed popularity for each reviewed business.

    Weights are summed as decimals so that totals and rankings do not depend on summation order.
    """
    weight = F.pow(0.5, F.col("age_days") / HALF_LIFE_DAYS).cast("decimal(8, 6)")
    return (
        history.groupBy("business_id")
        .agg(F.sum(weight).alias("appeal"))
        .join(get_business_cities(businesses), "business_id", "left")
        .join(
            get_open_business_ids(businesses).withColumn("is_open", F.lit(True)),
            "business_id",
            "left",
        )
        .withColumn("city", F.to_json(F.array("state", "city")))
        .drop("state")
    )


def recommend_businesses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top ten open, unreviewed businesses per user, based on reviews before 2023."""
    recommendations = recommend(*read_tables(spark, data_dir, "reviews", "businesses"))
    with new_version(spark, output_dir, "recommendations") as path:
        recommendations.write.parquet(path)
    return spark.read.schema(recommendations.schema).parquet(path)
