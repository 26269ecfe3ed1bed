"""Geospatial analytics: nearby competitors and business districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.listings import (
    get_business_categories,
    get_business_locations,
    is_open,
)
from highstreet.operators.density import DensityClustering
from highstreet.operators.proximity import find_nearby_matches
from highstreet.sources.tables import read_table

COMPETITOR_RADIUS_METRES = 500
DISTRICT_CLUSTERING = DensityClustering(radius_metres=300, min_neighbours=4)


def count_competitors(
    businesses: DataFrame, radius_metres: float = COMPETITOR_RADIUS_METRES
) -> DataFrame:
    """Count each open business's competitors and identify the nearest.

    A competitor is another open business within ``radius_metres`` that shares a category.
    """
    category_labels = (
        get_business_categories(businesses)
        .groupBy("business_id")
        .agg(F.sort_array(F.collect_set("category")).alias("labels"))
    )
    points = get_business_locations(businesses.filter(is_open())).join(
        category_labels, "business_id", "left"
    )
    matches = find_nearby_matches(
        points.withColumnRenamed("business_id", "id"), radius_metres
    )
    return matches.withColumnsRenamed(
        {"id": "business_id", "match_count": "competitor_count"}
    )


def find_districts(
    businesses: DataFrame, clustering: DensityClustering = DISTRICT_CLUSTERING
) -> DataFrame:
    """Return the core-point flag and district ID of each business with coordinates."""
    points = get_business_locations(businesses).withColumnRenamed("business_id", "id")
    return clustering.run(points).toDF("business_id", "is_core", "district_id")


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each open business's competitors within 500 metres and identify the nearest."""
    return count_competitors(read_table(spark, data_dir, "businesses"))


def business_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify commercial districts by density-based clustering of business locations."""
    return find_districts(read_table(spark, data_dir, "businesses"))
