"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. They then survive the loss of any executor, cut
the lineage of iterative jobs, and give the planner a true size to choose its joins by.
"""

import copy
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from highstreet.sources.files import resolve_hadoop_path

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured outside local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="highstreet-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def make_unique_name(prefix: str) -> str:
    """Return a unique directory name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{make_unique_name(prefix)}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the scratch root, preserving its partitioning and row order."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is deleted when Spark exits."""
    return MaterializedTable(frame).rows


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but the table is deleted at the end of the ``with`` block."""
    table = MaterializedTable(frame)
    try:
        yield table.rows
    finally:
        table.discard()


class MaterializedTable:
    """An intermediate table with metrics observed during the write.

    ``rows`` reads the table and ``figures`` holds the value of each aggregate passed by keyword, so
    an iterative job can check for convergence without a second pass over its state.
    """

    rows: DataFrame
    figures: dict[str, Any]

    def __init__(self, frame: DataFrame, **metrics: Column):
        self._spark = frame.sparkSession
        self._write(frame, metrics)

    def advance(self, frame: DataFrame, **metrics: Column) -> None:
        """Replace the contents with ``frame``, which may depend on them, and delete the old files.

        DataFrames derived from the previous ``rows`` must not be used afterwards.
        """
        previous = copy.copy(self)
        self._write(frame, metrics)
        previous.discard()

    def discard(self) -> None:
        """Delete this table's files."""
        fs, table_dir = self._location
        fs.delete(table_dir, True)
        fs.cancelDeleteOnExit(table_dir)

    def _write(self, frame: DataFrame, metrics: dict[str, Column]) -> None:
        path = make_scratch_path(self._spark, "working")
        observation = Observation()
        if metrics:
            metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
            frame = frame.observe(observation, *metric_exprs)
        frame.write.parquet(path)
        self._location = fs, table_dir = resolve_hadoop_path(self._spark, path)
        fs.deleteOnExit(table_dir)
        self.rows = self._spark.read.schema(frame.schema).parquet(path)
        self.figures = observation.get if metrics else {}
