"""Store token ids as Parquet list columns, laid out for selective reads.

A store is a directory of shards, range-partitioned and sorted by ``doc_id``. Small row groups and
pages, together with Parquet page indexes, let a filter on ``doc_id`` read only a few pages.
Lengths and offsets are separate columns, so they can be read without scanning the tokens.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.numbers import array_literal
from highstreet.llm.corpus import select_id_and_text, read_corpus_table
from highstreet.llm.encoding import create_encoder
from highstreet.llm.vocabularies import read_tokenizer_definition
from highstreet.operators.sizing import estimated_bytes
from highstreet.session import session_settings, get_shuffle_partitions
from highstreet.sources.scratch import make_scratch_path

END_ID = 0
STORE_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Delta encoding requires Parquet v2; without a dictionary, v1 writes plain integers.
_ENCODING_OPTIONS = {
    "dictionary": {"parquet.enable.dictionary#token_ids.list.element": "true"},
    "delta": {"parquet.writer.version": "PARQUET_2_0"},
}


@dataclass(frozen=True)
class TokenLayout:
    """Sizing and encoding options for a store. Each shard covers about ``shard_bytes`` of input."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_bytes: int = 128 * 2**20
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    docs_per_page: int = 128

    def writer_options(self) -> dict[str, str]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "compression": "zstd",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.docs_per_page),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "4",
            "parquet.enable.dictionary": "false",
            **_ENCODING_OPTIONS[self.encoding],
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each row, append ``end_id``, and write the ids to the new directory ``path``.

    An empty text produces only the end id. Null document ids sort last. Rows with the same id are
    ordered by text hash and may span shards. The shard count is at least the number of cores,
    capped at the number of shuffle partitions.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer_definition(tokenizer_path))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder(definition.value)
        shard_offset = 0
        for batch in batches:
            ids, counts = encoder.encode(batch["text"])
            offsets = np.append(0, np.cumsum(counts + 1))
            ids_with_eos = np.insert(ids, np.cumsum(counts), end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_offset": shard_offset + offsets[:-1],
                    "n_tokens": counts + 1,
                    "token_ids": pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), ids_with_eos
                    ),
                }
            )
            shard_offset += len(ids_with_eos)

    target_shards = math.ceil(estimated_bytes(docs) / layout.shard_bytes)
    num_shards = min(
        max(target_shards, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "origin"]
    encoded_df = (
        select_id_and_text(docs)
        .withColumns({"digest": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.spark_partition_id().alias("shard"))
        .mapInArrow(encode_batches, STORE_SCHEMA)
    )
    with session_settings(spark, _SMALL_BATCH_CONF):
        encoded_df.write.options(**layout.writer_options()).parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the global token offset. Computing it collects one total per shard to the driver.
    """
    df = spark.read.schema(STORE_SCHEMA).parquet(path)
    sizes = dict(df.groupBy("shard").sum("n_tokens").collect())
    offsets = accumulate(
        (sizes.get(shard, 0) for shard in range(max(sizes, default=0))), initial=0
    )
    start = array_literal(offsets, "bigint")[F.col("shard")] + F.col("shard_offset")
    return df.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def token_store_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write a token store, read it back, and return the CRC-32 of each document's token ids."""
    path = output_dir or make_scratch_path(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"), path, tokenizer_path
    )
    checksum = F.arrow_udf(_compute_checksums, "bigint")("token_ids").alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def _compute_checksums(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.values.to_numpy().astype("<i4", copy=False)
    bounds = pairwise(token_ids.offsets.to_pylist())
    return pa.array([zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64())
