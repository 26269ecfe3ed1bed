"""Helpers for reading corpus tables, building row keys and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.operators.sizing import estimated_bytes
from highstreet.session import session_settings
from highstreet.sources.scratch import MaterializedTable
from highstreet.sources.tables import get_table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Spark does not cut a file into splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if needed to parallelize text processing."""
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame only if it is too small to give each core an input split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < parallelism * _MIN_SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to bigint, and :func:`text_or_empty`."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def row_key() -> Column:
    """Build a join key, ``key``, from a row's ``doc_id`` and a hash of all its columns.

    The key is never null and, barring hash collisions, is shared only by exact duplicates.
    """
    digest = F.xxhash64("text", F.to_json(F.struct("*").dropFields("text")))
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("doc_id"), digest.alias("digest")).alias("key")


def replicate_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return each row of ``docs`` whose ``key`` is in ``copy_counts`` exactly ``copies`` times.

    ``copy_counts`` must have one row per key. Exact duplicates are combined before the shuffle.
    """
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    unique_docs = keyed_docs.groupBy("key").agg(F.first("row").alias("row"))
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return unique_docs.join(copy_counts, "key").select("row", copies).select("row.*")


def stored(frame: DataFrame, **figures: Column) -> MaterializedTable:
    """Materialize a DataFrame to shared storage with zstd and clean up its shuffle files.

    A job built from these steps needs disk space for its largest step, not for all steps combined.
    """
    with session_settings(frame.sparkSession, _LOW_DISK_USAGE_CONF):
        return MaterializedTable(frame, **figures)
