"""Detect duplicate ids, which matter because every duplicate row counts in the report rankings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField

from highstreet.operators.joins import filter_not_null
from highstreet.sources.tables import read_table

TABLE_KEYS = {
    "businesses": "business_id",
    "site_users": "user_id",
    "reviews": "review_id",
}


def find_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct version count and conflicting columns per duplicate id.

    Null is treated as a value. Values are compared by their 64-bit hashes to avoid shuffling text,
    and identical rows are pre-aggregated map-side.
    """
    fields = [field for field in df.schema if field.name != key]
    versions = filter_not_null(df, key).groupBy(key, *map(_hash_field, fields)).count()
    conflicting_columns = (
        F.when(F.min(field.name) != F.max(field.name), field.name) for field in fields
    )
    return (
        versions.groupBy(F.col(key).alias("entity_id"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.concat_ws("|", *conflicting_columns).alias("conflicting_columns"),
        )
        .filter("row_count > 1")
    )


def _hash_field(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, MapType):
        value = F.sort_array(F.map_entries(value))
    return F.xxhash64(F.isnull(field.name), value).alias(field.name)


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate business, user and review ids with their conflicting columns."""
    conflicts = [
        find_conflicts(read_table(spark, data_dir, table), key).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table, key in TABLE_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, conflicts)
