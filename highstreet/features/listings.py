"""Business features derived from listing rows. A business may have multiple listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.functions.lists import split_categories
from highstreet.operators.joins import filter_not_null


def filter_categorized(businesses: DataFrame) -> DataFrame:
    """Filter to the listings used in reports: those with a non-null id and category list."""
    return filter_not_null(businesses, "business_id", "categories")


def is_open() -> Column:
    """Return whether a listing marks the business as still operating."""
    return F.col("is_open") == 1


def clean_city() -> Column:
    """Return a listing's city, trimmed of spaces and lowercased."""
    return F.lower(F.trim("city"))


def has_valid_location() -> Column:
    """Return whether a listing's coordinates are in range and not the placeholder (0, 0)."""
    return F.expr(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"
    )


def get_open_business_ids(businesses: DataFrame) -> DataFrame:
    """Return the distinct ids of businesses with at least one listing marked open."""
    open_listings = filter_not_null(businesses, "business_id").filter(is_open())
    return open_listings.select("business_id").distinct()


def get_business_categories(businesses: DataFrame) -> DataFrame:
    """Return one row per business and distinct, non-empty, lowercased ``category``."""
    return (
        filter_categorized(businesses)
        .select(
            "business_id", F.explode(split_categories("categories")).alias("category")
        )
        .filter("category != ''")
        .distinct()
    )


def get_business_cities(businesses: DataFrame) -> DataFrame:
    """Return the minimum (``state``, normalized ``city``) pair per business, nulls last."""
    normalized_df = filter_not_null(businesses, "business_id").withColumn(
        "city", clean_city()
    )
    sort_key = F.struct(F.isnull("state"), "state", F.isnull("city"), "city")
    return (
        normalized_df.groupBy("business_id")
        .agg(F.min(sort_key).alias("place"))
        .select("business_id", "place.state", "place.city")
    )


def get_business_locations(businesses: DataFrame) -> DataFrame:
    """Return the minimum valid (``latitude``, ``longitude``) pair per business."""
    return (
        filter_not_null(businesses, "business_id")
        .filter(has_valid_location())
        .groupBy("business_id")
        .agg(F.min(F.struct("latitude", "longitude")).alias("at"))
        .select(
            "business_id",
            F.col("at.latitude").cast("double").alias("latitude"),
            F.col("at.longitude").cast("double").alias("longitude"),
        )
    )
