"""Sessionize each user's reviews and tips by inactivity gap.

Spark's session windows require a watermark, which would drop late events and withhold each user's
last session. Instead, sessions are stored in a table and each micro-batch is merged into the
affected month partitions. A session that crosses a month boundary is stored as two segments, which
are merged on read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from highstreet.functions.times import minute_of_day, month_index
from highstreet.operators.joins import filter_not_null
from highstreet.sources.scratch import MaterializedTable
from highstreet.streaming.backfill import backfill
from highstreet.streaming.job import StreamJob, for_each_batch

SESSION_GAP_MINUTES = 30

_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
_SESSION_SCHEMA = (
    "user_id string, session_start timestamp_ntz, session_end timestamp_ntz,"
    " review_rows bigint, tip_rows bigint"
)


class WritingSessions(StreamJob):
    """Maintains one row per session.

    A session merged into an earlier one is replaced by a tombstone with a null ``session_end``.
    """

    name = "writing_sessions"
    inputs = ("reviews", "tips")
    ignored_columns = ("text",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        key_columns = ["user_id", "session_start"]
        self.table = self.stored_table(
            "sessions", _SESSION_SCHEMA, key_columns, month_index("session_start")
        )

    def writer(self, reviews: DataFrame, tips: DataFrame) -> DataStreamWriter:
        events = reviews.selectExpr("user_id", "date", "true AS is_review").unionByName(
            tips.selectExpr("user_id", "date", "false AS is_review")
        )
        return for_each_batch(filter_not_null(events, "user_id", "date"), self.merge)

    def merge(self, events: DataFrame, batch_label: str) -> None:
        """Upsert the sessions a batch creates, extends or merges, unless already committed."""
        if self.table.last_label() == batch_label:
            return
        month = self.table.part.alias("month")
        new_intervals = MaterializedTable(
            _preaggregate_events(events).select("*", month),
            months=F.collect_set("month"),
        )
        time_bounds = new_intervals.rows.groupBy("user_id", "month").agg(
            F.expr(f"min(session_start) - {_SESSION_GAP_INTERVAL}").alias("earliest"),
            F.expr(f"max(session_end) + {_SESSION_GAP_INTERVAL}").alias("latest"),
        )
        candidate_sessions = (
            self.table.read(new_intervals.figures["months"])
            .select("*", month, F.lit(True).alias("is_stored"))
            .join(time_bounds, ["user_id", "month"])
            .filter("session_end >= earliest AND session_start <= latest")
            .drop("earliest", "latest")
        )
        self.table.commit(
            _merge_sessions(
                candidate_sessions.unionByName(new_intervals.rows), "month"
            ),
            batch_label,
        )
        new_intervals.discard()

    def result(self) -> DataFrame:
        segments = filter_not_null(self.table.read(), "session_end")
        padded_start = F.expr(f"session_start - {_SESSION_GAP_INTERVAL}")
        padded_end = F.expr(f"session_end + {_SESSION_GAP_INTERVAL}")
        is_within_month = month_index(padded_start) == month_index(padded_end)
        boundary_segments = segments.filter(~is_within_month).withColumn(
            "is_stored", F.lit(False)
        )
        return segments.filter(is_within_month).unionByName(
            _merge_sessions(boundary_segments)
        )


def _preaggregate_events(events: DataFrame) -> DataFrame:
    """Pre-aggregate each user's events into time buckets as wide as the session gap.

    Events in one bucket always belong to the same session. This leaves at most 48 rows per user per
    day, even for the most active users.
    """
    time_bucket = F.floor(minute_of_day("date") / SESSION_GAP_MINUTES)
    return (
        events.groupBy(
            "user_id",
            F.col("date").cast("date").alias("day"),
            time_bucket.alias("slot"),
        )
        .agg(
            F.min("date").alias("session_start"),
            F.max("date").alias("session_end"),
            F.count_if("is_review").alias("review_rows"),
            F.count_if(~F.col("is_review")).alias("tip_rows"),
            F.lit(False).alias("is_stored"),
        )
        .drop("day", "slot")
    )


def _merge_sessions(intervals: DataFrame, *partition_columns: str) -> DataFrame:
    """Merge stored sessions and new intervals that are within the session gap of each other.

    Returns new and updated sessions, plus tombstones for stored sessions merged into earlier ones.
    """
    user_window = Window.partitionBy("user_id", *partition_columns).orderBy(
        "session_start", "is_stored"
    )
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("session_start")
    is_new_session = max_previous_end.isNull() | (
        start > max_previous_end + F.expr(_SESSION_GAP_INTERVAL)
    )
    superseded_start = F.when(
        F.col("is_stored") & (start != F.col("chain_start")), start
    )
    return (
        intervals.withColumn("begins", is_new_session)
        .withColumn(
            "chain_start", F.max(F.when(F.col("begins"), start)).over(user_window)
        )
        .groupBy("user_id", *partition_columns, "chain_start")
        .agg(
            F.struct(
                F.max("session_end").alias("session_end"),
                F.sum("review_rows").alias("review_rows"),
                F.sum("tip_rows").alias("tip_rows"),
            ).alias("session"),
            F.collect_list(superseded_start).alias("absorbed"),
            F.bool_and("is_stored").alias("is_unchanged"),
        )
        .filter("NOT is_unchanged")
        .withColumn(
            "session_start", F.explode(F.array_append("absorbed", F.col("chain_start")))
        )
        .withColumn("session", F.when(start == F.col("chain_start"), F.col("session")))
        .select("user_id", "session_start", "session.*")
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each user's reviews and tips into writing sessions as they arrive."""
    return backfill(WritingSessions(spark, output_dir), data_dir)
