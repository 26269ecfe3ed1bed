"""Ingest raw feed deliveries into five typed tables and a quarantine table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from highstreet.feed.records import (
    has_required_ids,
    is_record,
    parse_records,
    with_json_fields,
)
from highstreet.functions.json_values import is_blank
from highstreet.session import run_concurrently
from highstreet.sources.schemas import DATASETS, FEED_LINES_SCHEMA
from highstreet.sources.scratch import temporary_table
from highstreet.sources.stored_table import StoredTable
from highstreet.streaming.backfill import backfill
from highstreet.streaming.job import StreamJob, for_each_batch

_LINEAGE_COLUMNS = ("line_id", "delivered_at")
_OUTCOMES = ("accepted", "rejected", "blank")


class FeedIngest(StreamJob):
    """Validates feed lines and routes them to typed tables or the quarantine table.

    A line is accepted if it is a single JSON object with the required IDs; all others are
    quarantined unchanged. Writes are idempotent: each table records its last committed batch, so a
    batch replayed after a restart is written only to the tables that missed it.
    """

    name = "feed_ingest"
    inputs = ("feed_lines",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        lineage_fields = [FEED_LINES_SCHEMA[name] for name in _LINEAGE_COLUMNS]
        self.tables = {
            dataset.name: self.stored_table(
                dataset.table, StructType([*dataset.schema, *lineage_fields])
            )
            for dataset in DATASETS
        }
        quarantine_schema = StructType(
            [*FEED_LINES_SCHEMA, StructField("outcome", StringType())]
        )
        self.quarantine = self.stored_table("quarantine", quarantine_schema)

    def writer(self, feed_lines: DataFrame) -> DataStreamWriter:
        outcome = (
            F.when(is_blank(F.col("line")), "blank")
            .when(is_record() & has_required_ids(), "accepted")
            .otherwise("rejected")
        )
        classified_df = (
            with_json_fields(feed_lines).withColumn("outcome", outcome).drop("fields")
        )
        return for_each_batch(classified_df, self._distribute)

    def _distribute(self, classified_df: DataFrame, batch_label: str) -> None:
        def append_if_uncommitted(route: tuple[StoredTable, DataFrame]) -> None:
            table, df = route
            if table.last_label() != batch_label:
                table.commit(df, batch_label)

        with temporary_table(classified_df) as lines:
            accepted_df = lines.filter("outcome = 'accepted'")
            routes = [(self.quarantine, lines.filter("outcome != 'accepted'"))]
            for dataset in DATASETS:
                dataset_df = accepted_df.filter(F.col("dataset") == dataset.name)
                routes.append(
                    (
                        self.tables[dataset.name],
                        parse_records(dataset_df, dataset, *_LINEAGE_COLUMNS),
                    )
                )
            run_concurrently(self.spark, append_if_uncommitted, routes)

    def result(self) -> DataFrame:
        accepted_dfs = [
            table.read().select(F.lit(name), "delivered_at", F.lit("accepted"))
            for name, table in self.tables.items()
        ]
        quarantined_df = self.quarantine.read().select(
            "dataset", "delivered_at", "outcome"
        )
        counts = (
            F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_lines")
            for outcome in _OUTCOMES
        )
        lines = reduce(DataFrame.union, accepted_dfs, quarantined_df)
        return lines.groupBy("dataset", "delivered_at").agg(*counts)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw deliveries into typed and quarantine tables, and count lines by outcome."""
    return backfill(FeedIngest(spark, output_dir), data_dir)
