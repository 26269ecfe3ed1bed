"""Validate an export's field names against the declared schema. A misnamed field reads as null."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.json_values import is_blank, parse_json_object
from highstreet.sources.json_lines import JsonExport
from highstreet.sources.schemas import DATASETS, Dataset
from highstreet.sources.scratch import materialize

NEVER_FILLED = "never_filled"
UNDECLARED = "undeclared"

_INITIAL_SAMPLE_ROWS = 1000

logger = logging.getLogger(__name__)


def warn_on_all_null_fields(df: DataFrame, dataset: Dataset) -> None:
    """Log a warning for each column that is null in all rows.

    A sample of the first rows nearly always has a value in every column. A full scan runs only
    for columns that are entirely null in the sample.
    """
    sample = df.select(*map(F.isnotnull, df.columns)).take(_INITIAL_SAMPLE_ROWS)
    null_in_sample = [
        name for i, name in enumerate(df.columns) if not any(row[i] for row in sample)
    ]
    if null_in_sample:
        for name, non_null_count in zip(
            null_in_sample, df.agg(*map(F.count, null_in_sample)).first()
        ):
            if not non_null_count:
                _log_field_warning(dataset.table, name, NEVER_FILLED)


def check_export_fields(spark: SparkSession, export: JsonExport) -> DataFrame:
    """Count the non-null values per table and field, in one pass over each file.

    Declared fields that are always null and undeclared fields with values get a ``warning``,
    which is also logged. A malformed line counts as a record with no fields.
    """
    counts = materialize(
        reduce(
            DataFrame.union, (_count(spark, export, dataset) for dataset in DATASETS)
        )
    )
    totals = counts.filter("field IS NULL").selectExpr(
        "source_table", "filled_rows AS total_rows"
    )
    is_all_null = F.col("filled_rows") == 0
    warning = F.when(~F.col("is_declared"), UNDECLARED).when(is_all_null, NEVER_FILLED)
    fields = (
        counts.filter("field IS NOT NULL")
        .join(F.broadcast(totals), "source_table")
        .select(
            "source_table",
            "field",
            "total_rows",
            "filled_rows",
            warning.alias("warning"),
        )
    )
    for row in (
        fields.filter("warning IS NOT NULL")
        .sort("source_table", "field")
        .toLocalIterator()
    ):
        _log_field_warning(row["source_table"], row["field"], row["warning"])
    return fields


def _count(spark: SparkSession, export: JsonExport, dataset: Dataset) -> DataFrame:
    """Count non-null values per field. The row with a null ``field`` holds the record total."""
    total_sentinel = F.lit(None).cast("string")
    non_null_fields = F.map_keys(
        F.map_filter("fields", lambda _, value: ~F.is_variant_null(value))
    )
    field_names = F.array_append(F.coalesce(non_null_fields, F.array()), total_sentinel)
    observed = (
        spark.read.text(export.path(dataset))
        .filter(~is_blank(F.col("value")))
        .select(parse_json_object(F.col("value")).alias("fields"))
        .select(F.explode(field_names), F.lit(1))
    )
    declared = F.explode(F.array_append(F.lit(export.fields(dataset)), total_sentinel))
    return (
        observed.union(spark.range(0, 1, numPartitions=1).select(declared, F.lit(0)))
        .toDF("field", "lines")
        .groupBy(F.lit(dataset.table).alias("source_table"), "field")
        .agg(
            F.sum("lines").alias("filled_rows"),
            (F.min("lines") == 0).alias("is_declared"),
        )
    )


def _log_field_warning(table: str, field: str, warning: str) -> None:
    logger.warning("%s: the field %r is %s", table, field, warning.replace("_", " "))
