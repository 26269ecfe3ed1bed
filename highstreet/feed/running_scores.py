"""Business review scores, updated incrementally from each delivery without a full recompute."""

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.reviews import MEASURES, sum_measures
from highstreet.feed.merging import DeliveryMerge
from highstreet.feed.records import text_field, parse_records, filter_valid_lines
from highstreet.functions.times import month_index
from highstreet.operators.joins import filter_not_null
from highstreet.sources.schemas import REVIEW
from highstreet.sources.scratch import materialize, make_scratch_path
from highstreet.sources.stored_table import StoredTable

_SCORES_SCHEMA = (
    "business_id string, reviews bigint, stars double, useful bigint, funny bigint, cool bigint,"
    " delivered_at timestamp_ntz"
)
_LEDGER_SCHEMA = f"{_SCORES_SCHEMA}, review_id string, line_id bigint"
_REVIEW_KEY = ["business_id", "review_id"]
# Ledger partition for review entries. The other partitions hold feed lines by delivery month.
_REVIEW_PART = 0
_LOAD_PREFIX = "load-"


class RunningScores(DeliveryMerge):
    """Running totals per business, backed by a ledger of applied updates in ``table``.

    The ledger has one entry per distinct review of a business, which keeps review counts exact,
    and one per feed line, which makes merges idempotent. Each update is committed to the ledger
    first and then to the totals under the same label. If a run fails between the two commits, the
    next run detects the label mismatch and completes the update.
    """

    dataset = REVIEW

    def __init__(self, spark: SparkSession, root: str):
        partition = F.coalesce(month_index("delivered_at"), F.lit(_REVIEW_PART))
        self.table = StoredTable(
            spark, f"{root}/review_ledger", _LEDGER_SCHEMA, part=partition
        )
        self.totals = StoredTable(
            spark, f"{root}/review_totals", _SCORES_SCHEMA, ["business_id"]
        )

    def load(self, export_df: DataFrame, **metadata: Any) -> None:
        """Initialize the ledger and totals from a full export."""
        entries = (
            filter_not_null(export_df, "business_id")
            .groupBy(*_REVIEW_KEY)
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
            .withColumn("reviews", F.isnotnull("review_id").cast("bigint"))
            .withColumns({"line_id": F.lit(None), "delivered_at": F.lit(None)})
        )
        self.table.replace(entries, _LOAD_PREFIX + uuid.uuid4().hex, **metadata)
        self.settle()

    def merge(self, feed_lines: DataFrame, **metadata: Any) -> None:
        """Add review lines to the scores, skipping those already processed."""
        self.settle()
        months = [
            month
            for (month,) in feed_lines.select(self.table.part).distinct().collect()
        ]
        new_lines = feed_lines.join(self.table.read(months), "line_id", "left_anti")
        lines = filter_valid_lines(new_lines, REVIEW, ["business_id"])
        lineage = ["line_id", "delivered_at"]
        new_records = materialize(
            parse_records(
                lines, REVIEW, text_field("review_id").alias("text_id"), *lineage
            ).select(
                "business_id", F.col("text_id").alias("review_id"), *MEASURES, *lineage
            )
        )
        keys = filter_not_null(new_records, "review_id").select(*_REVIEW_KEY).distinct()
        stored_keys = self.table.read([_REVIEW_PART]).join(
            keys, _REVIEW_KEY, "left_semi"
        )
        new_keys = keys.join(stored_keys, _REVIEW_KEY, "left_anti").withColumn(
            "reviews", F.lit(1)
        )
        line_entries = new_records.withColumn("reviews", F.lit(0))
        entries = line_entries.unionByName(new_keys, allowMissingColumns=True)
        self.table.commit(entries, uuid.uuid4().hex, **metadata)
        self.settle()

    def read(self) -> DataFrame:
        """Return each business's current score and the latest delivery that changed it."""
        return self.totals.read().select(
            "business_id",
            F.col("reviews").alias("total_users_reviewed"),
            sum_measures(F.col).alias("total_rate_value_received"),
            F.col("delivered_at").alias("last_delivery"),
        )

    def settle(self) -> None:
        """Apply the latest ledger commit to the totals, unless it has already been applied."""
        label = self.table.last_label()
        if label == self.totals.last_label():
            return
        entries = self.table.read_last_commit().select(*self.totals.schema.names)
        if label.startswith(_LOAD_PREFIX):
            self.totals.replace(_totals(entries), label)
        else:
            affected_ids = entries.select("business_id").distinct()
            previous_totals = self.totals.read().join(
                affected_ids, "business_id", "left_semi"
            )
            self.totals.commit(_totals(entries.unionByName(previous_totals)), label)


def _totals(entries: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("reviews", *MEASURES)]
    return entries.groupBy("business_id").agg(
        *sums, F.max("delivered_at").alias("delivered_at")
    )


def incremental_review_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored business review scores from the deliveries."""
    return RunningScores(
        spark, output_dir or make_scratch_path(spark, "store")
    ).refresh(data_dir)
