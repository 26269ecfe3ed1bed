"""History of each business's open flag and displayed rating, which upserts overwrite."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.feed.merging import DeliveryMerge
from highstreet.feed.records import parse_records, filter_valid_lines
from highstreet.sources.schemas import BUSINESS
from highstreet.sources.scratch import make_scratch_path
from highstreet.sources.stored_table import StoredTable
from highstreet.sources.tables import create_empty_df

_OBSERVATIONS_SCHEMA = "business_id string, delivered_at timestamp_ntz, line_id bigint, is_open int, stars float"
_VERSIONS_SCHEMA = (
    "business_id string, version_number int, is_open int, stars float,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz"
)


class StatusHistory(DeliveryMerge):
    """SCD Type 2 business status history: a version is valid from its delivery to the next change.

    The status observed in every delivery is also stored, and the versions of affected businesses
    are rebuilt from these observations. This keeps the history correct when a delivery arrives
    late, is duplicated or is retried after a failure.
    """

    dataset = BUSINESS
    starts_from_export = False

    def __init__(self, spark: SparkSession, root: str):
        self.sightings = StoredTable(
            spark, f"{root}/status_sightings", _OBSERVATIONS_SCHEMA, ["line_id"]
        )
        self.table = StoredTable(
            spark, f"{root}/status_history", _VERSIONS_SCHEMA, ["business_id"]
        )

    def load(self, export_df: DataFrame, **metadata: Any) -> None:
        """Initialize an empty history, since an export does not record when a status began."""
        self.sightings.replace(
            create_empty_df(export_df.sparkSession, _OBSERVATIONS_SCHEMA)
        )
        self.table.replace(
            create_empty_df(export_df.sparkSession, _VERSIONS_SCHEMA), **metadata
        )

    def merge(self, feed_lines: DataFrame, **metadata: Any) -> None:
        """Merge feed lines from any number of deliveries into the history."""
        lines = filter_valid_lines(feed_lines, BUSINESS, ["business_id"])
        self.sightings.commit(
            _get_latest_status_per_delivery(
                parse_records(lines, BUSINESS, "delivered_at", "line_id")
            )
        )
        incoming = self.sightings.read_last_commit()
        observations = self.sightings.read().join(incoming, "business_id", "left_semi")
        self.table.commit(
            _build_versions(_get_latest_status_per_delivery(observations)), **metadata
        )


def _get_latest_status_per_delivery(observations: DataFrame) -> DataFrame:
    """Return the status with the highest ``line_id`` for each business and delivery."""
    return observations.groupBy("business_id", "delivered_at").agg(
        F.max("line_id").alias("line_id"),
        F.max_by("is_open", "line_id").alias("is_open"),
        F.max_by("stars", "line_id").alias("stars"),
    )


def _build_versions(observations: DataFrame) -> DataFrame:
    """Build one version per status change. A window partition has at most one row per delivery."""
    window = Window.partitionBy("business_id").orderBy("delivered_at")
    status = F.struct("is_open", "stars")
    return (
        observations.withColumn(
            "is_change", ~status.eqNullSafe(F.lag(status).over(window))
        )
        .filter("is_change")
        .withColumns(
            {
                "version_number": F.row_number().over(window),
                "valid_from": F.col("delivered_at"),
                "valid_to": F.lead("delivered_at").over(window),
            }
        )
    )


def business_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the history of each business's open flag and rating across deliveries."""
    return StatusHistory(
        spark, output_dir or make_scratch_path(spark, "store")
    ).refresh(data_dir)
