"""Tests that category model features are partitioned so each task holds only a few businesses."""

from pyspark.sql import functions as F

from highstreet.models.suggested_categories import extract_business_features
from highstreet.session import session_settings
from tests.support.building import listing, review, table
from tests.support.plans import LARGE_DATA_CONFIG


def test_features_are_partitioned_by_business(spark):
    # Synthetic review text.
    text = " ".join(f"word{i}" for i in range(50))
    ids = [f"shop{i}" for i in range(40)]
    businesses_df = table(spark, "businesses", *map(listing, ids))
    reviews_df = table(
        spark, "reviews", *(review(key, "someone", key, text=text) for key in ids * 2)
    )

    with session_settings(spark, LARGE_DATA_CONFIG):
        features_df = extract_business_features(
            businesses_df, reviews_df, table(spark, "tips")
        )
        assignments = features_df.select(
            "business_id", F.spark_partition_id()
        ).collect()
    assert len(assignments) == 52 * len(ids) and len(set(assignments)) == len(ids)
