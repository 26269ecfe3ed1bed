"""Arrival lag of reviews and tips, which indicates how long recent metrics can keep changing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.feed.records import text_field, with_json_fields
from highstreet.functions.times import strict_time
from highstreet.sources.schemas import DATASETS
from highstreet.sources.tables import read_for_parsing

LATE_AFTER_HOURS = 48


def measure_lateness(
    feed_lines: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Compute late line counts and lag in whole hours per timestamped dataset and delivery."""
    timestamped_lines = feed_lines.filter(
        F.col("dataset").isin([ds.name for ds in DATASETS if ds.time_columns])
    )
    return (
        with_json_fields(timestamped_lines)
        .withColumn("written_at", strict_time(text_field("date")))
        .withColumn("age", F.expr("(delivered_at - written_at) div INTERVAL 1 HOUR"))
        .groupBy("dataset", "delivered_at")
        .agg(
            F.count("age").alias("dated_lines"),
            F.count_if(F.col("age") >= late_after_hours).alias("late_lines"),
            F.count_if(F.col("written_at") > F.col("delivered_at")).alias(
                "future_lines"
            ),
            F.median("age").alias("median_age_hours"),
            F.max("age").alias("max_age_hours"),
        )
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of reviews and tips in each delivery."""
    return measure_lateness(read_for_parsing(spark, data_dir, "feed_lines"))
