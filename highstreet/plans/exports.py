"""Full-table exports for downstream systems: the business directory and check-in events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from highstreet.features.checkins import checkin_events
from highstreet.features.listings import filter_categorized
from highstreet.functions.lists import time_list
from highstreet.functions.times import month_start, strict_time
from highstreet.sources.csv_files import DOUBLED_QUOTE, read_csv, write_csv
from highstreet.sources.schemas import BUSINESSES_SCHEMA
from highstreet.sources.scratch import make_scratch_path
from highstreet.sources.tables import read_for_parsing, read_table

DIRECTORY_FOLDER = "businesses.csv"
_DIRECTORY_COLUMNS = (
    "business_id name address city state postal_code stars review_count is_open"
)
DIRECTORY_SCHEMA = StructType(
    [BUSINESSES_SCHEMA[name] for name in _DIRECTORY_COLUMNS.split()]
)
EVENT_SCHEMA = "business_id string, checked_in_at timestamp_ntz, year int"


def write_directory(businesses: DataFrame, root: str) -> None:
    """Overwrite the business directory under ``root`` with categorized listings as standard CSV."""
    directory_df = filter_categorized(businesses).select(*DIRECTORY_SCHEMA.names)
    write_csv(directory_df, f"{root}/{DIRECTORY_FOLDER}", DOUBLED_QUOTE, quote_all=True)


def read_directory(spark: SparkSession, root: str) -> DataFrame:
    """Read the business directory written by :func:`write_directory`."""
    return read_csv(
        spark, f"{root}/{DIRECTORY_FOLDER}", DIRECTORY_SCHEMA, DOUBLED_QUOTE
    )


def find_rejected_checkins(checkins: DataFrame) -> DataFrame:
    """Return the check-in list entries that produce no event, with the rejection ``reason``."""
    reason = F.when(F.isnull("business_id"), "missing_id").when(
        strict_time(F.col("piece")).isNull(), "malformed"
    )
    return (
        checkins.select("business_id", F.explode(time_list("date")).alias("piece"))
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )


def write_checkin_events(checkins: DataFrame, root: str) -> None:
    """Overwrite ``events`` (partitioned by year) and ``quarantine`` under ``root``.

    There is no shuffle. Each task writes one file per year, which avoids sending an entire year
    to a single task.
    """
    events = checkin_events(checkins).withColumn("year", F.year("checked_in_at"))
    writer = events.write.option("partitionOverwriteMode", "static")
    writer.parquet(f"{root}/events", mode="overwrite", partitionBy="year")
    find_rejected_checkins(checkins).write.parquet(
        f"{root}/quarantine", mode="overwrite"
    )


def read_checkin_events(spark: SparkSession, root: str) -> DataFrame:
    """Read the event table. Filtering on ``year`` enables partition pruning."""
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/events")


def export_businesses_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the business directory as headerless CSV and read it back."""
    root = output_dir or make_scratch_path(spark, "directory")
    write_directory(read_table(spark, data_dir, "businesses"), root)
    return read_directory(spark, root)


def checkin_event_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the check-in lists into an event table and aggregate it by business and month."""
    root = output_dir or make_scratch_path(spark, "checkin-events")
    write_checkin_events(read_for_parsing(spark, data_dir, "checkins"), root)
    return (
        read_checkin_events(spark, root)
        .groupBy(
            "business_id", month_start(F.col("checked_in_at")).alias("month_start")
        )
        .agg(
            F.count("*").alias("check_in_count"),
            F.min("checked_in_at").alias("first_at"),
            F.max("checked_in_at").alias("latest_at"),
        )
    )
