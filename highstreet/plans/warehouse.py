"""Star schema for reporting tools: an activity fact table with business, user and date dimensions.

Each dimension has an unknown member (key 0) for null or unmatched values, so joins drop no events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.checkins import checkin_events
from highstreet.features.listings import get_business_cities
from highstreet.operators.joins import compute_salt_counts, salted_join, filter_not_null
from highstreet.operators.ranking import number_rows, top_k_per_group
from highstreet.operators.sizing import limit_task_size
from highstreet.session import run_concurrently
from highstreet.sources.scratch import temporary_table
from highstreet.sources.tables import repartition_for_parsing, read_tables
from highstreet.sources.versions import new_version

FACT_TABLE = "activity"
DIMENSION_KEYS = {
    "businesses": "business_key",
    "users": "user_key",
    "calendar": "date_key",
}


def deduplicate_events(
    reviews: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Union the latest review versions with distinct tips and check-ins, tagged by ``activity``."""
    latest_first = [
        F.desc_nulls_last(name) for name in ("date", "user_id", "business_id", "stars")
    ]
    sources = {
        "review": top_k_per_group(
            filter_not_null(reviews, "review_id"), ["review_id"], latest_first, 1
        ),
        "tip": tips.dropna(how="all").distinct().selectExpr("*", "NULL AS stars"),
        "checkin": checkin_events(checkins)
        .distinct()
        .selectExpr(
            "business_id", "checked_in_at AS date", "NULL AS user_id", "NULL AS stars"
        ),
    }
    review_activity, tip_activity, checkin_activity = (
        df.select(
            F.lit(name).alias("activity"), "business_id", "user_id", "date", "stars"
        )
        for name, df in sources.items()
    )
    return review_activity.union(tip_activity).union(checkin_activity)


def write_warehouse(
    businesses: DataFrame, users: DataFrame, events: DataFrame, path: str
) -> dict[str, DataFrame]:
    """Write and validate the four tables in the new directory ``path``, and return them by name."""
    spark, tables = events.sparkSession, {}

    def write_table(name: str, df: DataFrame) -> None:
        if key := DIMENSION_KEYS.get(name):
            unknown_member = spark.sql(f"SELECT 0 AS {key}")
            df = unknown_member.unionByName(df, allowMissingColumns=True)
        df.write.parquet(f"{path}/{name}")
        tables[name] = spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def write_with_surrogate_keys(name: str) -> None:
        numbered_df = number_rows(dimensions[name], dimensions[name].columns[:1])
        write_table(
            name, numbered_df.withColumnRenamed("position", DIMENSION_KEYS[name])
        )

    dimensions = {
        "businesses": get_business_cities(businesses),
        "users": filter_not_null(users, "user_id").select("user_id").distinct(),
    }
    run_concurrently(spark, write_with_surrogate_keys, list(dimensions))
    with temporary_table(_aggregate_daily_totals(events)) as daily_totals:
        write_table(FACT_TABLE, _build_fact_table(daily_totals, tables))
    write_table("calendar", _build_date_dimension(tables[FACT_TABLE]))
    verify_foreign_keys(tables)
    return tables


def verify_foreign_keys(tables: dict[str, DataFrame]) -> None:
    """Raise unless every foreign key in the fact table matches exactly one dimension row."""

    def verify_dimension(name: str) -> None:
        key = DIMENSION_KEYS[name]
        unique_keys = tables[name].groupBy(key).count().filter("count = 1")
        if (
            invalid_count := tables[FACT_TABLE]
            .select(key)
            .distinct()
            .join(unique_keys, key, "left_anti")
            .count()
        ):
            raise ValueError(
                f"{invalid_count} values of {key} do not find exactly one row in {name}"
            )

    run_concurrently(
        tables[FACT_TABLE].sparkSession, verify_dimension, list(DIMENSION_KEYS)
    )


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    date_key = F.zeroifnull(
        F.year("date") * 10_000 + F.month("date") * 100 + F.day("date")
    )
    return events.groupBy(
        "activity", "business_id", "user_id", date_key.alias("date_key")
    ).agg(F.count("*").alias("event_count"), F.sum("stars").alias("total_stars"))


def _look_up(df: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Left join a materialized DataFrame to each dimension, using its keyword as the join key.

    All check-ins share the same missing user key. Their rows compress so well that adaptive query
    execution would leave them in a single task, so hot keys are counted and salted.
    """
    joined_df = df
    for join_key, dimension in dimensions.items():
        joined_df = salted_join(
            joined_df, dimension, join_key, compute_salt_counts(df, join_key), "left"
        )
    return joined_df


def _build_fact_table(
    daily_totals: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Resolve surrogate keys and re-aggregate the daily totals, since unknown ids share key 0."""
    joined_df = _look_up(
        daily_totals, business_id=tables["businesses"], user_id=tables["users"]
    )
    foreign_keys = (F.zeroifnull(key).alias(key) for key in DIMENSION_KEYS.values())
    measures = (F.sum(name).alias(name) for name in ("event_count", "total_stars"))
    return joined_df.groupBy("activity", *foreign_keys).agg(*measures)


def _build_date_dimension(facts: DataFrame) -> DataFrame:
    day_expr = (
        "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100) AS day"
    )
    days = (
        facts.select("date_key")
        .filter("date_key != 0")
        .distinct()
        .selectExpr("date_key", day_expr)
    )
    date_parts = (f"{part}(day) AS {part}" for part in ("year", "quarter", "month"))
    return days.selectExpr("*", *date_parts, "weekday(day) + 1 AS weekday_number")


def activity_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all activity into a star schema and return the facts joined to businesses and users.

    Each run writes a new version, which atomically replaces all four tables after validation.
    """
    inputs = read_tables(
        spark, data_dir, "businesses", "site_users", "reviews", "tips", "checkins"
    )
    businesses, users, reviews, tips, checkins = inputs
    with limit_task_size(*inputs), new_version(spark, output_dir, "warehouse") as path:
        events = deduplicate_events(reviews, tips, repartition_for_parsing(checkins))
        tables = write_warehouse(businesses, users, events, path)
    enriched_facts = _look_up(
        tables[FACT_TABLE], business_key=tables["businesses"], user_key=tables["users"]
    )
    return enriched_facts.select(
        *tables[FACT_TABLE].columns, "business_id", "state", "city", "user_id"
    )
