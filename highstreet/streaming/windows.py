"""Sliding-window rating aggregates per city.

Reviews must be aggregated per business before the city join, or skew would send all reviews of the
busiest business to one task. A streaming query without a watermark cannot aggregate both before and
after a join. Instead, each micro-batch is aggregated separately and merged into a stored table,
reading only the affected month partitions.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from highstreet.features.listings import get_business_cities
from highstreet.features.reviews import has_valid_rating
from highstreet.functions.times import month_index
from highstreet.operators.joins import filter_not_null
from highstreet.sources.scratch import MaterializedTable, materialize
from highstreet.streaming.backfill import backfill
from highstreet.streaming.job import StreamJob, for_each_batch

WINDOW_DAYS = 7
LOW_RATING = 2

# Keys must not be null, so the nullable state and city are wrapped in a struct, which never is.
_KEY_COLUMNS = ["place", "window_start"]
_METRIC_COLUMNS = ["rating_count", "low_count", "star_total"]
_WINDOW_SCHEMA = (
    "place struct<state: string, city: string>, window_start date,"
    " rating_count bigint, low_count bigint, star_total double"
)


class CityWindows(StreamJob):
    """Aggregates each city's ratings and low ratings in seven-day windows starting at midnight."""

    name = "city_windows"
    inputs = ("reviews",)
    lookups = ("businesses",)
    ignored_columns = ("text",)

    def __init__(
        self, spark: SparkSession, businesses: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.businesses = businesses
        self.table = self.stored_table(
            "windows", _WINDOW_SCHEMA, _KEY_COLUMNS, month_index("window_start")
        )

    @cached_property
    def places(self) -> DataFrame:
        """The business-to-city lookup table, materialized once and reused across batches."""
        return materialize(get_business_cities(self.businesses))

    def writer(self, reviews: DataFrame) -> DataStreamWriter:
        ratings = reviews.filter(has_valid_rating()).select(
            "business_id", "date", "stars"
        )
        return for_each_batch(filter_not_null(ratings, "business_id", "date"), self.add)

    def add(self, ratings: DataFrame, batch_label: str) -> None:
        """Upsert the totals of the windows a batch affects, unless it is already committed."""
        if self.table.last_label() == batch_label:
            return
        batch_totals = MaterializedTable(
            _aggregate_windows(ratings, self.places),
            months=F.collect_set(self.table.part),
        )
        stored_windows = self.table.read(batch_totals.figures["months"])
        previous_totals = stored_windows.select(
            *_KEY_COLUMNS, F.struct(*_METRIC_COLUMNS).alias("earlier")
        )
        updated_metrics = {
            name: F.col(name) + F.zeroifnull(f"earlier.{name}")
            for name in _METRIC_COLUMNS
        }
        self.table.commit(
            batch_totals.rows.join(previous_totals, _KEY_COLUMNS, "left").withColumns(
                updated_metrics
            ),
            batch_label,
        )
        batch_totals.discard()

    def result(self) -> DataFrame:
        mean_stars = (F.col("star_total") / F.col("rating_count")).alias("mean_stars")
        output_columns = [
            "place.*",
            "window_start",
            "rating_count",
            "low_count",
            mean_stars,
        ]
        return self.table.read().select(*output_columns)


def _aggregate_windows(ratings: DataFrame, business_cities: DataFrame) -> DataFrame:
    """Aggregate ratings by city and sliding window.

    Only daily city totals, not individual reviews, are expanded into the seven overlapping windows.
    """
    day_start = F.col("date").cast("date").cast("timestamp_ntz").alias("day")
    metric_sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    return (
        ratings.groupBy("business_id", day_start)
        .agg(
            F.count("*").alias("rating_count"),
            F.count_if(F.col("stars") <= LOW_RATING).alias("low_count"),
            F.sum("stars").alias("star_total"),
        )
        .join(business_cities, "business_id")
        .groupBy("state", "city", "day")
        .agg(*metric_sums)
        .groupBy("state", "city", F.window("day", f"{WINDOW_DAYS} days", "1 day"))
        .agg(*metric_sums)
        .selectExpr(
            "struct(state, city) AS place",
            "date(window.start) AS window_start",
            *_METRIC_COLUMNS,
        )
    )


def stream_city_review_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each city's review volume and low ratings over sliding seven-day windows."""
    return backfill(CityWindows.for_tables(spark, data_dir, output_dir), data_dir)
