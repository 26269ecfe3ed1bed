"""Parse rows of ``feed_lines`` into typed records."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.functions.json_values import json_text, parse_json_object
from highstreet.functions.times import strict_time
from highstreet.sources.json_lines import JSON_OPTIONS
from highstreet.sources.schemas import DATASETS, Dataset


def with_json_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` map parsed from ``line``; null unless it is exactly one JSON object."""
    return lines.withColumn("fields", parse_json_object(F.col("line")))


def text_field(name: str) -> Column:
    """Return the named entry of ``fields`` if it is a JSON string, otherwise null."""
    return json_text(F.col("fields")[name])


def is_record() -> Column:
    """Check whether a line is a single JSON object from a known dataset."""
    return F.isnotnull("fields") & F.col("dataset").isin(
        [dataset.name for dataset in DATASETS]
    )


def has_required_ids() -> Column:
    """Check that every ID required by the line's dataset is a non-empty string. Never null."""
    checks = []
    for name in sorted({name for dataset in DATASETS for name in dataset.ids}):
        is_required = F.col("dataset").isin(
            [ds.name for ds in DATASETS if name in ds.ids]
        )
        checks.append(~is_required | (F.coalesce(text_field(name), F.lit("")) != ""))
    return reduce(and_, checks)


def parse_records(
    lines: DataFrame, dataset: Dataset, *extra_cols: Column | str
) -> DataFrame:
    """Parse ``line`` into the dataset's table columns, followed by ``extra_cols``.

    Invalid numbers, maps and timestamps become null. String columns accept any value as JSON text.
    """
    record = F.from_json("line", dataset.json_schema, JSON_OPTIONS)
    return (
        lines.withColumn("record", record)
        .select("record.*", *extra_cols)
        .withColumns({name: strict_time(F.col(name)) for name in dataset.time_columns})
    )


def filter_valid_lines(
    feed_lines: DataFrame, dataset: Dataset, required_fields: Iterable[str]
) -> DataFrame:
    """Keep the dataset's lines that are one JSON object with a string in each required field."""
    lines = with_json_fields(feed_lines.filter(F.col("dataset") == dataset.name))
    return lines.filter(
        reduce(and_, (text_field(name).isNotNull() for name in required_fields))
    )
