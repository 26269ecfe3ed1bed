"""Upsert deliveries into the tables of current businesses, users and reviews."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from highstreet.features.reviews import MEASURES
from highstreet.feed.merging import DeliveryMerge
from highstreet.feed.records import parse_records, filter_valid_lines
from highstreet.operators.joins import (
    split_by_bloom_filter,
    bloom_filter_join,
    skew_join,
    filter_not_null,
)
from highstreet.operators.ranking import top_k_per_group
from highstreet.sources.schemas import BUSINESS, FEED_LINES_SCHEMA, REVIEW, USER
from highstreet.sources.scratch import materialize, make_scratch_path
from highstreet.sources.stored_table import StoredTable


class CurrentRecords(DeliveryMerge):
    """A stored table in which an incoming record replaces older rows with the same key.

    Versions are compared by ``time_column`` and then by source line ID, with nulls lowest. The
    highest version is kept, so merges are idempotent and independent of delivery order.
    ``tie_breaks`` resolves ties between exported rows, which have no source line ID.
    """

    key: str
    time_column = "delivered_at"
    tie_breaks: Sequence[str] = ()

    def __init__(self, spark: SparkSession, root: str):
        lineage = [
            StructField("source_line_id", LongType()),
            FEED_LINES_SCHEMA["delivered_at"],
        ]
        schema = StructType([*self.dataset.schema, *lineage])
        self.table = StoredTable(
            spark, f"{root}/{self.dataset.table}", schema, [self.key]
        )

    def load(self, export_df: DataFrame, **metadata: Any) -> None:
        """Initialize the table from a full export, dropping rows with a null key."""
        null_lineage = {"source_line_id": F.lit(None), "delivered_at": F.lit(None)}
        records = filter_not_null(export_df, self.key).withColumns(null_lineage)
        self.table.replace(self._to_keep(records), **metadata)

    def merge(
        self, feed_lines: DataFrame, by_day: bool = False, **metadata: Any
    ) -> DataFrame:
        """Upsert lines from any number of deliveries, writing only new keys and newer versions.

        Only the key and the two version columns are read from the stored table.
        Return the upserted records or, with ``by_day``, each day's upserts with validity intervals.
        """
        incoming = parse_records(
            filter_valid_lines(feed_lines, self.dataset, [self.key]),
            self.dataset,
            F.col("line_id").alias("source_line_id"),
            "delivered_at",
        )
        group_cols = [F.col("delivered_at").cast("date")] if by_day else []
        candidates = materialize(self._newest(incoming, *group_cols))
        version = F.struct(self.time_column, "source_line_id")
        stored_version = F.col("to_beat")
        existing = (
            bloom_filter_join(
                self.table.read(), candidates.select(self.key), "left_semi"
            )
            .groupBy(self.key)
            .agg(F.max(version).alias("to_beat"))
        )
        joined = candidates.join(existing, self.key, "left")
        upserts = joined.filter(
            stored_version.isNull() | (version > stored_version)
        ).drop("to_beat")
        if by_day:
            upserts = materialize(self._with_validity(upserts, version))
        self.table.commit(
            upserts.filter("valid_to IS NULL") if by_day else upserts, **metadata
        )
        return upserts

    def replay(self, feed_lines: DataFrame, **metadata: Any) -> DataFrame:
        """Merge once and return the history. Existing rows expire at their key's first upsert."""
        existing = self.table.read()
        upserts = self.merge(feed_lines, by_day=True, **metadata)
        end_dates = upserts.groupBy(self.key).agg(F.min("valid_from").alias("valid_to"))
        possible_matches, unchanged = split_by_bloom_filter(
            existing, upserts.select(self.key)
        )
        with_end_dates = skew_join(
            possible_matches, end_dates.hint("merge"), self.key, "left"
        )
        previous_versions = with_end_dates.unionByName(
            unchanged, allowMissingColumns=True
        )
        return upserts.unionByName(previous_versions, allowMissingColumns=True)

    def _with_validity(self, records: DataFrame, version: Column) -> DataFrame:
        """Mark each record valid from its delivery date to the first delivery of a newer version.

        Empty intervals are dropped. A window partition has at most one record per day.
        """
        day = F.col("delivered_at").cast("date")
        newest_first = Window.partitionBy(self.key).orderBy(version.desc(), day)
        newer_rows = newest_first.rowsBetween(Window.unboundedPreceding, -1)
        history = records.withColumns(
            {"valid_from": day, "valid_to": F.min(day).over(newer_rows)}
        )
        return history.filter("valid_to IS NULL OR valid_from < valid_to")

    def _to_keep(self, export_df: DataFrame) -> DataFrame:
        return export_df

    def _newest(self, versions: DataFrame, *group_cols: Column) -> DataFrame:
        sort_cols = (self.time_column, "source_line_id", *self.tie_breaks)
        order = [F.desc_nulls_last(name) for name in sort_cols]
        return top_k_per_group(versions, [self.key, *group_cols], order, 1).drop(
            "position"
        )


class CurrentBusinesses(CurrentRecords):
    """The latest delivered record for each business, falling back to all its exported rows."""

    dataset = BUSINESS
    key = "business_id"


class CurrentUsers(CurrentRecords):
    """The latest delivered record for each user, falling back to all their exported rows."""

    dataset = USER
    key = "user_id"


class CurrentReviews(CurrentRecords):
    """The most recently edited version of each review, regardless of delivery time."""

    dataset = REVIEW
    key = "review_id"
    time_column = "date"
    tie_breaks = ("user_id", "business_id", *MEASURES, "text")

    def _to_keep(self, export_df: DataFrame) -> DataFrame:
        return self._newest(export_df)


def upsert_businesses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered businesses and return the current rows with their source line IDs."""
    current = CurrentBusinesses(spark, output_dir or make_scratch_path(spark, "store"))
    columns = "business_id name city state postal_code stars review_count is_open source_line_id"
    return current.refresh(data_dir).select(*columns.split())


def upsert_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered users and return the current rows with their source line IDs."""
    current = CurrentUsers(spark, output_dir or make_scratch_path(spark, "store"))
    columns = "user_id name member_since review_count fans elite source_line_id"
    return current.refresh(data_dir).select(*columns.split())


def upsert_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and edited reviews, keeping one current version each and ignoring stale edits."""
    current = CurrentReviews(spark, output_dir or make_scratch_path(spark, "store"))
    return current.refresh(data_dir).drop("delivered_at")
