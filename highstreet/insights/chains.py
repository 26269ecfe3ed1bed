"""Rating analytics for chains (businesses that share a name)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.reviews import has_valid_rating
from highstreet.operators.joins import filter_not_null
from highstreet.sources.tables import read_tables

MIN_OUTLET_RATINGS = 5


def compare_outlets(
    businesses: DataFrame, reviews: DataFrame, min_ratings: int = MIN_OUTLET_RATINGS
) -> DataFrame:
    """Aggregate ratings per chain and identify its best and worst outlets.

    Names are trimmed and lowercased; a business with multiple names uses the lexicographically
    smallest. Only outlets with at least ``min_ratings`` ratings can be best or worst, and ties are
    broken by the smallest ID.
    """
    outlets = (
        filter_not_null(businesses, "business_id")
        .withColumn("chain", F.lower(F.trim("name")))
        .filter("chain != ''")
        .groupBy("business_id")
        .agg(F.min("chain").alias("chain"))
    )
    ratings = (
        reviews.filter(has_valid_rating())
        .groupBy("business_id")
        .agg(F.count("*").alias("ratings"), F.sum("stars").alias("stars"))
    )
    outlet_stars = F.when(
        F.col("ratings") >= min_ratings, F.col("stars") / F.col("ratings")
    )

    def get_outlet_with_min(metric: Column) -> Column:
        return F.min_by(
            "business_id", F.when(metric.isNotNull(), F.struct(metric, "business_id"))
        )

    return (
        outlets.join(ratings, "business_id", "left")
        .groupBy("chain")
        .agg(
            F.count("*").alias("outlet_count"),
            F.zeroifnull(F.sum("ratings")).alias("rating_count"),
            (F.sum("stars") / F.sum("ratings")).alias("mean_stars"),
            get_outlet_with_min(-outlet_stars).alias("best_id"),
            F.max(outlet_stars).alias("best_stars"),
            get_outlet_with_min(outlet_stars).alias("worst_id"),
            F.min(outlet_stars).alias("worst_stars"),
        )
        .filter("outlet_count > 1")
    )


def chain_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's overall rating and identify its best and worst outlets."""
    return compare_outlets(*read_tables(spark, data_dir, "businesses", "reviews"))
