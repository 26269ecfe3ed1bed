"""Ingest the site's full export and daily deliveries into a data directory."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.times import strict_time
from highstreet.operators.ranking import number_rows
from highstreet.quality.fields import warn_on_all_null_fields
from highstreet.session import run_concurrently
from highstreet.sources.files import exists, list_names
from highstreet.sources.json_lines import JsonExport
from highstreet.sources.schemas import DATASETS, Dataset
from highstreet.sources.tables import read_table, get_table_path

_LINE_IDS_PER_MINUTE = 10**11


def import_export(spark: SparkSession, export: JsonExport, data_dir: str) -> None:
    """Write the five datasets of an export as new Parquet tables, parsing each file once.

    No cleaning or filtering is applied. An existing table raises an error and is left unchanged.
    """

    def convert_to_parquet(dataset: Dataset) -> None:
        timestamp_columns = {
            name: strict_time(F.col(name)) for name in dataset.time_columns
        }
        df = export.read(spark, dataset).withColumns(timestamp_columns)
        df.write.parquet(get_table_path(data_dir, dataset.table))
        warn_on_all_null_fields(read_table(spark, data_dir, dataset.table), dataset)

    run_concurrently(spark, convert_to_parquet, DATASETS)


def receive_delivery(
    spark: SparkSession, delivery: JsonExport, delivered_at: datetime, data_dir: str
) -> None:
    """Append a delivery's raw lines to ``feed_lines``, skipping those already ingested.

    Line ids are derived from the delivery minute and the line's position. Later lines therefore
    have higher ids, which the merge relies on, and re-ingesting a delivery only adds missing lines.
    A delivery may omit datasets. The table is partitioned by delivery time and dataset, unless
    it was created unpartitioned.
    """
    epoch_minute, remainder = divmod(
        delivered_at - datetime(1970, 1, 1), timedelta(minutes=1)
    )
    if remainder:
        raise ValueError(
            f"the time of a delivery must be a whole minute, not {delivered_at}"
        )
    raw_dfs = [
        _lines(spark, delivery, dataset)
        for dataset in DATASETS
        if exists(spark, delivery.path(dataset))
    ]
    if not raw_dfs:
        raise FileNotFoundError(f"no dataset was delivered in {delivery.root}")

    numbered_lines = number_rows(
        reduce(DataFrame.unionByName, raw_dfs), ["file", "split_start", "row"]
    )
    delivery_ts = F.lit(delivered_at.isoformat()).cast("timestamp_ntz")
    line_id = F.col("position") + epoch_minute * _LINE_IDS_PER_MINUTE
    lines = numbered_lines.select(
        line_id.alias("line_id"), "dataset", delivery_ts.alias("delivered_at"), "line"
    )

    path = get_table_path(data_dir, "feed_lines")
    if exists(spark, path):
        existing_lines = read_table(spark, data_dir, "feed_lines").filter(
            F.col("delivered_at") == delivery_ts
        )
        lines = lines.join(existing_lines, "line_id", "left_anti")
    is_unpartitioned = any(
        name.endswith(".parquet") for name in list_names(spark, path)
    )
    lines.write.parquet(
        path, "append", None if is_unpartitioned else ["delivered_at", "dataset"]
    )


def _lines(spark: SparkSession, delivery: JsonExport, dataset: Dataset) -> DataFrame:
    return spark.read.text(delivery.path(dataset)).select(
        F.lit(dataset.name).alias("dataset"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row"),
    )
