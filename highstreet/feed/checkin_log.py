"""A deduplicated check-in table built from potentially overlapping check-in lists."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.checkins import checkin_events
from highstreet.feed.merging import DeliveryMerge
from highstreet.feed.records import text_field, filter_valid_lines
from highstreet.feed.validity import mark_always_valid
from highstreet.operators.joins import bloom_filter_join
from highstreet.sources.schemas import CHECKIN
from highstreet.sources.scratch import materialize, make_scratch_path
from highstreet.sources.stored_table import StoredTable
from highstreet.sources.tables import repartition_for_parsing

_SCHEMA = "business_id string, checked_in_at timestamp_ntz, was_delivered boolean"
_EVENT_KEY = ["business_id", "checked_in_at"]


class CheckinLog(DeliveryMerge):
    """Check-ins deduplicated by business and timestamp. All shuffles use that key to avoid skew."""

    dataset = CHECKIN

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, f"{root}/checkins", _SCHEMA)

    def load(self, export_df: DataFrame, **metadata: Any) -> None:
        """Initialize the table from the check-in lists of a full export.

        Range partitioning co-locates each business's check-ins, so they are partially aggregated
        before any downstream shuffle.
        """
        events = (
            checkin_events(repartition_for_parsing(export_df))
            .repartitionByRange(*_EVENT_KEY)
            .distinct()
        )
        self.table.replace(events.withColumn("was_delivered", F.lit(False)), **metadata)

    def merge(
        self, feed_lines: DataFrame, by_day: bool = False, **metadata: Any
    ) -> DataFrame:
        """Insert delivered check-ins that are not already in the table.

        The table is pre-filtered to the incoming keys, so most of it is scanned but never
        shuffled. Returns the inserted check-ins; with ``by_day``, each has ``valid_from`` set to
        the date of its first delivery.
        """
        field_names = CHECKIN.schema.names
        checkins = filter_valid_lines(feed_lines, CHECKIN, field_names).select(
            *(text_field(name).alias(name) for name in field_names), "delivered_at"
        )
        valid_from = F.min(F.col("delivered_at").cast("date")).alias("valid_from")
        events = (
            checkin_events(checkins, "delivered_at")
            .groupBy(*_EVENT_KEY)
            .agg(valid_from)
        )
        incoming_df = materialize(events if by_day else events.drop("valid_from"))
        existing_df = bloom_filter_join(
            self.table.read(), incoming_df.select(*_EVENT_KEY), "left_semi"
        )
        new_df = incoming_df.join(existing_df, _EVENT_KEY, "left_anti").withColumn(
            "was_delivered", F.lit(True)
        )
        if by_day:
            new_df = materialize(new_df)
        self.table.commit(new_df, **metadata)
        return new_df

    def replay(self, feed_lines: DataFrame, **metadata: Any) -> DataFrame:
        """Run a single merge and return all rows with their validity. Check-ins never expire."""
        existing_df = mark_always_valid(self.table.read())
        new_df = self.merge(feed_lines, by_day=True, **metadata)
        return existing_df.unionByName(new_df, allowMissingColumns=True)

    def summary(self) -> DataFrame:
        """Return total and delivery-only counts and the first and latest check-in per business."""
        return (
            self.table.read()
            .groupBy("business_id")
            .agg(
                F.count("*").alias("check_in_count"),
                F.count_if("was_delivered").alias("added_count"),
                F.min("checked_in_at").alias("first_at"),
                F.max("checked_in_at").alias("latest_at"),
            )
        )


def merge_checkins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered check-in lists into the check-in table, skipping duplicates."""
    checkin_log = CheckinLog(spark, output_dir or make_scratch_path(spark, "store"))
    checkin_log.refresh(data_dir)
    return checkin_log.summary()
