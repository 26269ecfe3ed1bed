"""Primary key uniqueness and referential integrity checks."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.operators.summaries import aggregate_to_rows
from highstreet.sources.tables import read_tables, register_views

_KEY_PROFILE_SQL = """
    SELECT count(*) AS total_rows, count(DISTINCT IDENTIFIER(:key)) AS distinct_count
    FROM IDENTIFIER(:view)
"""


def profile_key(spark: SparkSession, view: str, key: str) -> DataFrame:
    """Count a view's rows and distinct ``key`` values. Equal counts indicate a unique key."""
    profile = spark.sql(_KEY_PROFILE_SQL, args={"view": view, "key": key})
    return profile.withColumnRenamed("distinct_count", f"distinct_{key}_count")


def count_orphans(
    parent_df: DataFrame, column: str, sources: dict[str, DataFrame]
) -> DataFrame:
    """Count each source's rows by whether the foreign key ``column`` is null, orphaned or matched.

    All tables are counted by ID in a single aggregation, so a hot key reduces to one row per task
    and no join is needed.
    """
    tagged_dfs = [
        df.select(F.col(column).alias("id"), F.lit(index).alias("origin"))
        for index, df in enumerate([parent_df, *sources.values()])
    ]
    origin = F.col("origin")
    counts_by_id = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("id")
        .agg(
            F.bool_or(origin == 0).alias("is_known"),
            *(
                F.count_if(origin == index).alias(name)
                for index, name in enumerate(sources, 1)
            ),
        )
    )
    return aggregate_to_rows(
        counts_by_id, [_summarize_foreign_key(name, column) for name in sources]
    )


def _summarize_foreign_key(source: str, column: str) -> Column:
    row_count = F.col(source)
    has_id = F.isnotnull("id")
    is_known = F.col("is_known")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

    return F.struct(
        F.lit(source).alias("source_table"),
        F.lit(column).alias("source_column"),
        count_rows_where(F.lit(True)).alias("total_rows"),
        count_rows_where(~has_id).alias("null_rows"),
        count_rows_where(has_id & ~is_known).alias("orphan_rows"),
        F.count_if(has_id & ~is_known & (row_count > 0)).alias("orphan_ids"),
        count_rows_where(has_id & is_known).alias("matched_rows"),
    )


def business_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``businesses`` view and check in SQL whether ``business_id`` is a unique key."""
    register_views(spark, data_dir, "businesses")
    return profile_key(spark, "businesses", "business_id")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews, tips and check-in lists that joins drop due to null or orphaned keys."""
    businesses, users, reviews, tips, checkins = read_tables(
        spark, data_dir, "businesses", "site_users", "reviews", "tips", "checkins"
    )
    user_content = {"reviews": reviews, "tips": tips}
    business_counts = count_orphans(
        businesses, "business_id", user_content | {"checkins": checkins}
    )
    return business_counts.unionByName(count_orphans(users, "user_id", user_content))
