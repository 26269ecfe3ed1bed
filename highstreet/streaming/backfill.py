"""Backfill a streaming job with historical data from stored tables before it goes live.

A micro-batch consists of whole files, regardless of size, and a checkpoint tracks files only by
path. Jobs therefore do not read the source tables directly. Each run copies the required columns of
new files into the job's history directory, split for several batches, and records the source file
names in a manifest.
"""

import json
import math

from pyspark.sql import DataFrame

from highstreet.sources.files import (
    list_names,
    make_folder,
    move,
    read_text,
    write_text,
)
from highstreet.sources.leases import sole_writer
from highstreet.sources.scratch import make_unique_name
from highstreet.sources.tables import read_table_files, list_table_files
from highstreet.streaming.job import StreamJob, read_parquet_stream

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_SOURCE_MANIFEST = "_sources.json"


class TableRewrittenError(RuntimeError):
    """Previously ingested files were modified or deleted, so new rows cannot be identified."""


def backfill(job: StreamJob, data_dir: str) -> DataFrame:
    """Stream unprocessed rows through the job in micro-batches and return its result.

    Each input file is processed exactly once, regardless of when it was added. An interrupted
    backfill is safe to retry. If a table was rewritten, raises :class:`TableRewrittenError` without
    changing any data.
    """
    with sole_writer(job.spark, job.root):
        new_files = {
            table: _find_new_files(job, data_dir, table) for table in job.inputs
        }
        streams = []
        for table, files in new_files.items():
            file_count = _add_to_history(job, data_dir, table, files) if files else 0
            files_per_batch = min(
                math.ceil(file_count / MIN_BATCHES) or math.inf, MAX_FILES_PER_BATCH
            )
            options = {
                "recursiveFileLookup": "true",
                "maxFilesPerTrigger": files_per_batch,
            }
            streams.append(
                read_parquet_stream(
                    job.spark, _get_history_path(job, table), table, **options
                )
            )
        job.catch_up(*streams)
    return job.result()


def _get_history_path(job: StreamJob, table: str) -> str:
    return f"{job.root}/history/{table}"


def _find_new_files(job: StreamJob, data_dir: str, table: str) -> dict[str, str]:
    history_dir, ingested = _get_history_path(job, table), {}
    make_folder(job.spark, history_dir)
    for load_id in list_names(job.spark, history_dir):
        ingested |= json.loads(
            read_text(job.spark, f"{history_dir}/{load_id}/{_SOURCE_MANIFEST}")
        )
    files = list_table_files(job.spark, data_dir, table)
    if not ingested.items() <= files.items():
        raise TableRewrittenError(
            f"{table} was rewritten; give {job.name} a new output folder"
        )
    return {
        name: fingerprint for name, fingerprint in files.items() if name not in ingested
    }


def _add_to_history(
    job: StreamJob, data_dir: str, table: str, files: dict[str, str]
) -> int:
    """Stage the files' rows and a source manifest, then move both into the history atomically.

    Returns the number of data files written.
    """
    spark = job.spark
    history_dir = _get_history_path(job, table)
    df = read_table_files(spark, data_dir, table, files).drop(*job.ignored_columns)
    staging_dir = f"{job.root}/history/{make_unique_name('draft')}"
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / MIN_BATCHES)).parquet(
        staging_dir
    )
    write_text(spark, f"{staging_dir}/{_SOURCE_MANIFEST}", json.dumps(files))
    file_count = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    move(spark, staging_dir, f"{history_dir}/{len(list_names(spark, history_dir)):06d}")
    return file_count
