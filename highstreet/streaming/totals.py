"""Running totals. Partial aggregation before the shuffle keeps hot keys cheap.

Each micro-batch emits the updated totals for the keys it changed. Upserting them is idempotent, so
the stored tables stay correct when a batch is replayed after a restart.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from highstreet.features.checkins import summarize_checkins
from highstreet.features.listings import filter_categorized
from highstreet.features.reviews import MEASURES, ranking_score, total_stars_and_votes
from highstreet.operators.batches import deduplicate_within_partitions
from highstreet.operators.joins import filter_not_null
from highstreet.operators.ranking import numbered_top_k
from highstreet.plans.reports import TOP_BUSINESSES
from highstreet.sources.scratch import MaterializedTable, materialize
from highstreet.streaming.backfill import backfill
from highstreet.streaming.job import StreamJob, for_each_batch

# The stored ranking holds up to RESERVE_FACTOR * k rows, of which only the top k are returned.
RESERVE_FACTOR = 10


class AuthorScores(StreamJob):
    """Maintains one row per author with their review count, score and latest review time."""

    name = "author_scores"
    inputs = ("reviews",)
    ignored_columns = ("text",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = (
            "user_id string, total_review_counts bigint, total_rate_value_received double,"
            " latest_review timestamp_ntz"
        )
        self.table = self.stored_table("scores", schema, ["user_id"])

    def writer(self, reviews: DataFrame) -> DataStreamWriter:
        scores = (
            filter_not_null(reviews, "user_id")
            .groupBy("user_id")
            .agg(
                F.count("review_id").alias("total_review_counts"),
                total_stars_and_votes(),
                F.max("date").alias("latest_review"),
            )
        )
        return for_each_batch(scores, self.table.commit)

    def result(self) -> DataFrame:
        return self.table.read()


class CheckinTotals(StreamJob):
    """Maintains one row per business with its check-in count and first and latest check-in."""

    name = "checkin_totals"
    inputs = ("checkins",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = (
            "business_id string, check_in_count bigint, latest_checkout string,"
            " first_checkout string"
        )
        self.table = self.stored_table("totals", schema, ["business_id"])

    def writer(self, checkins: DataFrame) -> DataStreamWriter:
        totals = summarize_checkins(filter_not_null(checkins, "business_id"))
        return for_each_batch(totals, self.table.commit)

    def result(self) -> DataFrame:
        return self.table.read()


class BusinessLeaderboard(StreamJob):
    """Maintains the top ``k`` categorized businesses by review score, refreshed every batch."""

    name = "business_leaderboard"
    inputs = ("reviews",)
    lookups = ("businesses",)
    ignored_columns = ("text",)

    def __init__(
        self,
        spark: SparkSession,
        businesses: DataFrame,
        output_dir: str | None = None,
        k: int = TOP_BUSINESSES,
    ):
        super().__init__(spark, output_dir)
        self.k = k
        self.businesses = businesses
        score_schema = "business_id string, total_users_reviewed bigint, total_rate_value_received double"
        self.scores = self.stored_table("scores", score_schema, ["business_id"])
        self.ranking = self.stored_table("ranking", f"position int, {score_schema}")

    @cached_property
    def contenders(self) -> DataFrame:
        """The business IDs eligible for ranking, materialized once and reused across batches."""
        return materialize(
            filter_categorized(self.businesses).select("business_id").distinct()
        )

    def writer(self, reviews: DataFrame) -> DataStreamWriter:
        """Aggregate scores per business.

        Distinct reviews are counted by deduplicating first, so the state holds one key per review
        instead of a set per business.
        """
        distinct_reviews = deduplicate_within_partitions(
            reviews.select("business_id", "review_id")
        ).dropDuplicates()
        combined_df = reviews.select("business_id", *MEASURES).unionByName(
            distinct_reviews, allowMissingColumns=True
        )
        scores = (
            filter_not_null(combined_df, "business_id")
            .groupBy("business_id")
            .agg(
                F.count("review_id").alias("total_users_reviewed"),
                total_stars_and_votes(),
            )
        )
        return for_each_batch(scores, self._publish)

    def _publish(self, updates: DataFrame, batch_label: str) -> None:
        """Upsert the updated scores and merge them into the stored ranking incrementally.

        All other scores rank below the previous ranking's last row, so positions above that cutoff
        are exact without reading them. Votes can be negative, so scores can drop; if fewer than
        ``k`` rows remain above the cutoff, fall back to a full scan of the scores.
        """
        self.scores.commit(updates, batch_label)
        updates = self._of_contenders(self.scores.read_last_commit())
        previous_ranking = self.ranking.read()
        cutoff_df = (
            previous_ranking.orderBy(F.desc("position"))
            .limit(1)
            .withColumn("is_end", F.lit(True))
        )
        candidates = updates.union(
            previous_ranking.drop("position").join(updates, "business_id", "left_anti")
        )
        candidates_with_cutoff = candidates.withColumn("is_end", F.lit(False)).union(
            cutoff_df.drop("position")
        )
        merged = MaterializedTable(
            self._ranked(candidates_with_cutoff),
            end=F.expr("min(if(is_end, position, NULL))"),
        )

        last_exact_position = (merged.figures["end"] or RESERVE_FACTOR * self.k + 1) - 1
        if last_exact_position >= self.k:
            self.ranking.replace(
                merged.rows.filter(F.col("position") <= last_exact_position),
                batch_label,
            )
        else:
            self.ranking.replace(
                self._ranked(self._of_contenders(self.scores.read())), batch_label
            )
        merged.discard()

    def _of_contenders(self, scores: DataFrame) -> DataFrame:
        return scores.join(self.contenders, "business_id", "left_semi")

    def _ranked(self, scores: DataFrame) -> DataFrame:
        return numbered_top_k(scores, ranking_score(), RESERVE_FACTOR * self.k)

    def result(self) -> DataFrame:
        return self.ranking.read().filter(F.col("position") <= self.k)


def stream_user_review_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep every author's review count and score up to date as reviews arrive."""
    return backfill(AuthorScores(spark, output_dir), data_dir)


def stream_checkin_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep each business's check-in count and first and latest check-in up to date."""
    return backfill(CheckinTotals(spark, output_dir), data_dir)


def stream_top_businesses_by_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live ranking of the top 20 businesses by reviews, stars and votes."""
    return backfill(
        BusinessLeaderboard.for_tables(spark, data_dir, output_dir), data_dir
    )
