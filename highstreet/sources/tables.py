"""Readers for the Parquet tables in a data directory."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from highstreet.sources.files import exists
from highstreet.sources.schemas import TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(get_table_path(data_dir, name))
        .select(*schema.names)
    )


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Map each file's table-relative path to a fingerprint of its size and modification time."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    fingerprint = F.concat_ws("@", "length", F.unix_millis("modificationTime"))
    files = (
        reader.load(get_table_path(data_dir, name))
        .select("_metadata.file_path", fingerprint)
        .collect()
    )
    return {
        unquote(path).rpartition(get_table_path("", name))[2]: fingerprint
        for path, fingerprint in files
    }


def read_table_files(
    spark: SparkSession, data_dir: str, name: str, files: Iterable[str]
) -> DataFrame:
    """Read a subset of the files returned by :func:`list_table_files`."""
    path = get_table_path(data_dir, name)
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    paths = [path + file for file in files]
    return (reader if paths == [path] else reader.option("basePath", path)).parquet(
        *paths
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that needs no Spark tasks to scan."""
    return spark.read.schema(schema).parquet()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and apply :func:`repartition_for_parsing`."""
    return repartition_for_parsing(read_table(spark, data_dir, name))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Increase parallelism for rows that cost far more to parse than to shuffle.

    Repartitions to one partition per core if there are fewer partitions than cores. A large table
    already has enough input splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register tables as unfiltered temp views of the same name (default: all existing tables)."""
    existing_tables = (
        name for name in TABLE_SCHEMAS if exists(spark, get_table_path(data_dir, name))
    )
    for name in names or existing_tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
