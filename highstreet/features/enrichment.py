"""The enriched business table: complete listings with their categories, tags and weekly hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.attributes import build_tag_lists
from highstreet.features.listings import filter_categorized, is_open
from highstreet.features.opening_hours import (
    explode_opening_hours,
    total_business_hours,
    compute_weekly_hours,
)
from highstreet.functions.lists import split_categories
from highstreet.functions.literals import is_present
from highstreet.operators.joins import compute_salt_counts, salted_join, filter_not_null
from highstreet.sources.tables import read_table


def summarize_listings(businesses: DataFrame) -> DataFrame:
    """Aggregate the categorized listings of each business in one scan and one shuffle.

    Returns ``total_business_hours`` and the non-null flags ``has_categories``, ``has_attributes``,
    ``has_hours`` and ``has_open_row``. Tags are not built here because the reports only need to
    know whether one exists.
    """
    is_categorized = F.col("categories").isNotNull()
    row_flags = {
        "has_categories": is_categorized,
        "has_attributes": is_categorized
        & F.exists(F.map_values("attributes"), is_present),
        "has_open_row": is_categorized & is_open(),
    }
    flagged_df = filter_not_null(businesses, "business_id").select(
        "business_id",
        F.when(is_categorized, F.col("hours")).alias("hours"),
        *(flag.eqNullSafe(True).alias(name) for name, flag in row_flags.items()),
    )
    return (
        explode_opening_hours(flagged_df, keep_empty=True)
        .groupBy("business_id")
        .agg(
            *(F.bool_or(name).alias(name) for name in row_flags),
            (F.count("day_name") > 0).alias("has_hours"),
            total_business_hours(),
        )
    )


def get_complete_businesses(businesses: DataFrame) -> DataFrame:
    """Return :func:`summarize_listings` for businesses with categories, an attribute and hours."""
    return summarize_listings(filter_categorized(businesses)).filter(
        "has_attributes AND has_hours"
    )


def enrich(businesses: DataFrame) -> DataFrame:
    """Return rows of complete businesses, with ``categories`` and ``overall_attributes`` as arrays.

    Tags and hours are aggregated per ``business_id`` and joined back to each of its rows.
    """
    return _with_tags_and_hours(businesses, build_tag_lists(businesses))


def _with_tags_and_hours(businesses: DataFrame, tags: DataFrame) -> DataFrame:
    hours = compute_weekly_hours(businesses).select(
        "business_id", "total_business_hours"
    )
    listings = (
        filter_categorized(businesses)
        .drop("attributes", "hours")
        .withColumn("categories", split_categories("categories"))
        .withColumn("category_count", F.size("categories"))
    )
    salt_counts = compute_salt_counts(listings, "business_id")
    return salted_join(
        listings, tags.join(hours, "business_id"), "business_id", salt_counts
    )


def _join_array_column(df: DataFrame, col_name: str) -> DataFrame:
    return df.withColumn(col_name, F.array_join(col_name, "|"))


def enrich_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched business table, with categories and tags as ``|``-delimited strings."""
    businesses = read_table(spark, data_dir, "businesses")
    tags = _join_array_column(build_tag_lists(businesses), "overall_attributes")
    return _join_array_column(_with_tags_and_hours(businesses, tags), "categories")
