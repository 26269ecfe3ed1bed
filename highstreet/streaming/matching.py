"""Stateful matching across micro-batches: review deduplication and tip-to-review joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from highstreet.functions.times import epoch_days
from highstreet.operators.batches import (
    deduplicate_within_partitions,
    is_first_in_batch,
)
from highstreet.operators.joins import filter_not_null
from highstreet.sources.schemas import REVIEWS_SCHEMA
from highstreet.streaming.backfill import backfill
from highstreet.streaming.job import StreamJob, append_to_parquet

FOLLOW_UP_DAYS = 7


class UniqueReviews(StreamJob):
    """Deduplicates reviews on all columns, so edited reviews are kept as separate rows."""

    name = "unique_reviews"
    inputs = ("reviews",)

    def writer(self, reviews: DataFrame) -> DataStreamWriter:
        """Deduplicate on a SHA-256 row digest to keep review text out of the state store."""
        deduplicated_df = (
            filter_not_null(reviews, "review_id")
            .withColumn("digest", _hash_row())
            .filter(is_first_in_batch(F.col("digest")))
            .dropDuplicates(["digest"])
        )
        return append_to_parquet(
            deduplicated_df.select(*REVIEWS_SCHEMA.names), f"{self.root}/reviews"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(REVIEWS_SCHEMA).parquet(f"{self.root}/reviews")


def _hash_row() -> Column:
    # Add zero to normalize -0.0 to 0.0: they compare equal but cast to different strings.
    values = [
        F.col(name) + 0.0 if name == "stars" else F.col(name)
        for name in REVIEWS_SCHEMA.names
    ]
    return F.unhex(
        F.sha2(F.to_json(F.array(*(value.cast("string") for value in values))), 256)
    )


class TipFollowUps(StreamJob):
    """Finds tips whose author reviewed the same business within a week, in any arrival order."""

    name = "tip_follow_ups"
    inputs = ("tips", "reviews")
    ignored_columns = ("text",)

    def writer(self, tips: DataFrame, reviews: DataFrame) -> DataStreamWriter:
        """Join the two streams on user, business and week bucket.

        Adding the week to the join key compares a tip only with reviews from the same or next week,
        and reduces skew from hot user-business pairs. Stateful deduplication runs only on the tips
        and matches, which are both small; running it on reviews would store each in state twice.
        """
        tip_events = _drop_nulls_and_local_duplicates(
            tips, "user_id", "business_id", "date AS tipped_at"
        ).dropDuplicates()
        review_events = _drop_nulls_and_local_duplicates(
            reviews, "user_id", "business_id", "review_id", "date AS reviewed_at"
        )
        candidate_weeks = F.explode(
            F.array(_week_bucket("tipped_at"), _week_bucket("tipped_at") + 1)
        )
        tip_events = tip_events.withColumn("week", candidate_weeks)
        review_events = review_events.withColumn("week", _week_bucket("reviewed_at"))
        matches = tip_events.join(
            review_events, ["user_id", "business_id", "week"]
        ).filter(
            f"reviewed_at BETWEEN tipped_at AND tipped_at + INTERVAL {FOLLOW_UP_DAYS} DAYS"
        )
        return append_to_parquet(
            matches.drop("week").dropDuplicates(), f"{self.root}/matches"
        )

    def result(self) -> DataFrame:
        schema = (
            "user_id string, business_id string, tipped_at timestamp_ntz, review_id string,"
            " reviewed_at timestamp_ntz"
        )
        return self.spark.read.schema(schema).parquet(f"{self.root}/matches")


def _drop_nulls_and_local_duplicates(stream: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, drop rows with any nulls and deduplicate within each partition."""
    projected_df = stream.selectExpr(*columns)
    return deduplicate_within_partitions(
        filter_not_null(projected_df, *projected_df.columns)
    )


def _week_bucket(timestamp_column: str) -> Column:
    return F.floor(epoch_days(F.col(timestamp_column)) / FOLLOW_UP_DAYS)


def stream_unique_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered reviews in the stream while keeping edits."""
    return backfill(UniqueReviews(spark, output_dir), data_dir)


def stream_tip_review_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find tips whose author followed up with a full review within a week."""
    return backfill(TipFollowUps(spark, output_dir), data_dir)
