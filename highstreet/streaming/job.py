"""Base class and helpers for streaming jobs: output paths, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from highstreet.session import session_settings
from highstreet.sources.schemas import TABLE_SCHEMAS
from highstreet.sources.scratch import make_scratch_path
from highstreet.sources.stored_table import StoredTable
from highstreet.sources.tables import read_tables

# Superseded files are retained for this many batches so that in-flight reads can finish.
RETAINED_BATCHES = 100

# Without a watermark, state is unbounded. RocksDB keeps it off-heap, and changelog checkpointing
# makes checkpoint cost scale with batch size rather than state size.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This format keeps a join's state in one store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, **options: str | int
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in a directory, regardless of file age."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.options(maxFileAge="36500d", **options).parquet(path)


class StreamJob(ABC):
    """Base class for a streaming query and its output tables, all stored under ``root``.

    ``inputs`` names the streaming source tables and ``lookups`` the static tables passed to the
    constructor. ``ignored_columns`` lists wide input columns that the job never reads.

    Restarting a job in the same directory resumes it with exactly-once semantics. The number of
    state partitions is fixed by the session's shuffle partition setting at the first start.
    """

    name: str
    inputs: tuple[str, ...]
    lookups: tuple[str, ...] = ()
    ignored_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = f"{output_dir or make_scratch_path(spark, 'stream')}/{self.name}"
        self.checkpoint = f"{self.root}/checkpoint"

    @classmethod
    def for_tables(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> "StreamJob":
        """Create the job, reading its static lookup tables from ``data_dir``."""
        lookups = read_tables(spark, data_dir, *cls.lookups)
        return cls(spark, *lookups, output_dir)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query from one stream per entry in ``inputs``, without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result for all data processed so far from the job's stored output."""

    def stored_table(
        self,
        name: str,
        schema: StructType | str,
        key_columns: Sequence[str] = (),
        partition_expr: Column | None = None,
    ) -> StoredTable:
        """Return an output table stored under the job's root directory."""
        return StoredTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            key_columns,
            partition_expr,
            RETAINED_BATCHES,
        )

    def watch(self, landing_dir: str) -> list[DataFrame]:
        """Return one file stream per input, reading ``<landing_dir>/<table>`` recursively.

        Recursive lookup disables partition discovery, so the stream can resume from a checkpoint
        created for another source directory, such as a backfill's checkpoint.
        """
        return [
            read_parquet_stream(
                self.spark, f"{landing_dir}/{table}", table, recursiveFileLookup="true"
            )
            for table in self.inputs
        ]

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        writer = self.writer(*streams).option("checkpointLocation", self.checkpoint)
        with session_settings(self.spark, _STATE_STORE_CONFIG):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(*streams, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows and its label to ``process_batch``.

    The label is stable across retries.
    """
    writer = stream.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch-{batch_id}")
    )


def append_to_parquet(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet sink, whose metadata log hides files from uncommitted batches."""
    return stream.writeStream.format("parquet").option("path", path)
