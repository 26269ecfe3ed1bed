"""Detect invalid coordinates, which would assign a business to the wrong neighbourhood."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.listings import clean_city, has_valid_location
from highstreet.functions.geo import great_circle_metres
from highstreet.operators.joins import skew_join, filter_not_null
from highstreet.sources.tables import read_table

CITY_RADIUS_METRES = 50_000

# Quantize coordinates to this resolution to bound the median's aggregation state.
_STEPS_PER_DEGREE = 100


def compute_city_centres(locations: DataFrame) -> DataFrame:
    """Return the median of the valid coordinates per state and city, which is robust to outliers."""

    def quantized_median(column: str) -> Column:
        quantized = F.floor(F.col(column) * _STEPS_PER_DEGREE)
        return (F.median(quantized) / _STEPS_PER_DEGREE).alias(f"city_{column}")

    valid_df = locations.filter(has_valid_location())
    return valid_df.groupBy("state", "city").agg(
        quantized_median("latitude"), quantized_median("longitude")
    )


def find_misplaced(
    businesses: DataFrame, radius_metres: float = CITY_RADIUS_METRES
) -> DataFrame:
    """Check distinct business locations against their city and return those with a ``problem``."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    locations = (
        filter_not_null(businesses, "business_id")
        .withColumn("city", clean_city())
        .select(
            "business_id",
            "state",
            "city",
            latitude.cast("double"),
            longitude.cast("double"),
        )
        .distinct()
    )
    centre = F.col("city_latitude"), F.col("city_longitude")
    is_in_city = has_valid_location() & (
        great_circle_metres((latitude, longitude), centre) <= radius_metres
    )
    problem = (
        F.when(latitude.isNull() | longitude.isNull(), "missing")
        .when((latitude == 0) & (longitude == 0), "placeholder")
        .when(is_in_city, None)
        .when(
            great_circle_metres((longitude, latitude), centre) <= radius_metres,
            "swapped",
        )
        .when(~has_valid_location(), "out_of_range")
        .when(~is_in_city, "far_from_city")
    )
    with_centres = skew_join(
        locations, compute_city_centres(locations), ["state", "city"], "left"
    )
    return filter_not_null(
        with_centres.select(*locations.columns, problem.alias("problem")), "problem"
    )


def misplaced_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that are missing, swapped, out of range or far from the business's city."""
    return find_misplaced(read_table(spark, data_dir, "businesses"))
