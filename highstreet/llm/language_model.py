"""Stupid-backoff scores (Brants et al., 2007) from n-gram count tables, by grouping and joining.

1. Documents are tokenized once and stored in blocks of a few megabytes.
2. The n-grams of each block are counted and partitioned by their 64-bit hashes. A frequent n-gram
   is pre-aggregated to one row per block, which avoids hot keys.
3. Each partition is aggregated into a count table, which is joined to its exploded n-grams.
4. The counts are shuffled back to their blocks, where each word backs off to its longest known
   n-gram and the scores are summed per document.

Steps 2 and 3 process the hash range in several passes to reduce peak disk usage.
Every n-gram of every document is counted, and no table is pruned, broadcast or collected.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from highstreet.llm.corpus import select_id_and_text, read_documents, stored
from highstreet.llm.text_batches import (
    encode_alphanumeric_words,
    concat_ranges,
    sum_segments,
    slice_text_batches,
)
from highstreet.session import session_settings, get_shuffle_partitions

ORDER = 3
BACKOFF = 0.4
PASSES = 3

_NGRAMS_PER_SHARD = 2**20
_MAX_SHARDS_PER_PARTITION = 16
# A hash join cannot spill, so shards with more n-grams than this use a sort-merge join.
_MAX_HASHED_NGRAMS = 2**24
_SLOT_BITS = 32
_SPARK_CONF = {
    # A row of the block table is about a megabyte.
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    # Lets the join on shard and n-gram reuse the partitioning by shard alone.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Size Spark's fixed-capacity hash map to fit a shard's count table, so no resizing is needed.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
}


def score_documents(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    passes: int = PASSES,
) -> DataFrame:
    """Compute ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity`` for each row.

    N-gram counts come from ``reference`` if given. Otherwise they come from ``docs``, excluding the
    occurrence being scored (leave-one-out); duplicate rows still count towards each other. Words
    are case-insensitive runs of letters and digits, and n-grams never span documents. The first
    words of a text use their shorter context without a penalty. An out-of-vocabulary word backs off
    once more, to a count of 1. A text without words has a score of 0 and a null perplexity.
    """
    spark = docs.sparkSession
    packed = _pack_blocks(docs, is_counted=reference is None, is_scored=True)
    if reference is not None:
        packed = packed.union(_pack_blocks(reference, is_counted=True, is_scored=False))

    # Blocks that are counted but not scored get negative ids.
    row_id = F.monotonically_increasing_id()
    with session_settings(spark, _SPARK_CONF):
        blocks = stored(
            packed.withColumn(
                "block", F.when(F.col("is_scored"), row_id).otherwise(-1 - row_id)
            ),
            all_words=F.sum("n_words"),
            counted_words=F.sum(F.when(F.col("is_counted"), F.col("n_words"))),
        )
        ngrams_per_pass = (blocks.figures["all_words"] or 0) * order / passes
        min_shards = get_shuffle_partitions(spark)
        target_shards = math.ceil(ngrams_per_pass / _NGRAMS_PER_SHARD)
        shards_per_pass = min(
            max(target_shards, min_shards), _MAX_SHARDS_PER_PARTITION * min_shards
        )
        join_hint = (
            "shuffle_hash"
            if ngrams_per_pass <= shards_per_pass * _MAX_HASHED_NGRAMS
            else "merge"
        )
        shard_count = shards_per_pass * passes
        pass_results = [
            stored(
                _look_up(
                    blocks.rows,
                    order,
                    range(start, start + shards_per_pass),
                    shard_count,
                    join_hint,
                )
            )
            for start in range(0, shard_count, shards_per_pass)
        ]

        def score(block: pa.Table, matches: pa.Table) -> pa.Table:
            ngrams = _BlockNgrams(block.to_pylist()[0], order, shard_count)
            return _score_block(ngrams, matches, counted_words, backoff)

        counted_words = blocks.figures["counted_words"] or 0
        matches = reduce(DataFrame.union, (table.rows for table in pass_results))
        grouped_blocks, grouped_matches = (
            df.filter("block >= 0").groupBy("block") for df in (blocks.rows, matches)
        )
        schema = "doc_id long, n_words long, n_backoffs long, log10_score double"
        scores = stored(
            grouped_blocks.cogroup(grouped_matches).applyInArrow(score, schema)
        ).rows

    for table in (blocks, *pass_results):
        table.discard()
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def stupid_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using the trigram counts of the whole corpus."""
    return score_documents(read_documents(spark, data_dir))


def _pack_blocks(docs: DataFrame, is_counted: bool, is_scored: bool) -> DataFrame:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = encode_alphanumeric_words(batch["text"])
            vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "n_words": [len(words.codes)],
                    "lengths": [_compress_int64(words.lengths)],
                    "hashes": [
                        _compress_int64(
                            np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
                        )
                    ],
                    "codes": [_compress_int64(words.codes)],
                }
            )

    schema = (
        "doc_ids array<long>, n_words long, lengths binary, hashes binary, codes binary"
    )
    flags = {"is_counted": F.lit(is_counted), "is_scored": F.lit(is_scored)}
    return select_id_and_text(docs).mapInArrow(pack, schema).withColumns(flags)


def _look_up(
    blocks: DataFrame, order: int, shards: range, shard_count: int, join_hint: str
) -> DataFrame:
    """Count how often each block's n-grams in the given shards occur in other blocks.

    An n-gram's address within its block combines its shard and its index (``slot``) in the shard's
    sorted list. Both sides of the join reuse the same shuffle.
    """
    shard_ngrams = partial(
        _shard_ngrams, order=order, shards=shards, shard_count=shard_count
    )
    exploded = (
        blocks.mapInArrow(
            shard_ngrams, "shard int, block long, grams array<long>, counts array<int>"
        )
        .repartitionById(len(shards), "shard")
        .select("shard", "block", "counts", F.posexplode("grams").alias("slot", "gram"))
        .selectExpr("shard", "block", "slot", "gram", "counts[slot] AS own")
    )
    count_table = (
        exploded.groupBy("shard", "gram")
        .agg(F.sum("own").alias("total"), F.count("block").alias("blocks"))
        .filter("blocks > 1")
    )
    matches = exploded.join(count_table.hint(join_hint), ["shard", "gram"]).select(
        "block",
        (F.col("shard") * 2**_SLOT_BITS + F.col("slot")).alias("address"),
        (F.col("total") - F.col("own")).alias("elsewhere"),
    )
    return matches.mapInArrow(
        _group_by_block, "block long, address_steps binary, counts binary"
    )


class _BlockNgrams:
    """The n-gram hashes of one block. ``by_order[n - 1]`` holds those of order n, in text order."""

    def __init__(self, block: dict, order: int, shard_count: int):
        self.block = block
        self._shard_count = np.uint64(shard_count)
        self.lengths = _decompress_int64(block["lengths"])
        self.positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        unigrams = ngrams = _decompress_int64(block["hashes"]).view(np.uint64)[
            _decompress_int64(block["codes"])
        ]
        self.by_order = [unigrams]
        for context_len in range(1, order):
            ngrams = (
                ngrams[:-1] * np.uint64(0x9E3779B97F4A7C15) + unigrams[context_len:]
            )
            self.by_order.append(ngrams[self.positions[context_len:] >= context_len])

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard. Shards are hash ranges, so hash order implies shard order."""
        return (((ngrams >> 32) * self._shard_count) >> 32).view(np.int64)

    def in_shards(self, shards: range) -> np.ndarray:
        """Return the n-grams of all orders in the hash range of the given consecutive shards."""
        count = int(self._shard_count)
        start, stop = (
            -(-(shard << 32) // count) << 32 for shard in (shards.start, shards.stop)
        )
        low, high = np.uint64(start), np.uint64(stop - 1)
        return np.concatenate(
            [
                hashes.compress((hashes >= low) & (hashes <= high))
                for hashes in self.by_order
            ]
        )


def _shard_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, shards: range, shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and counts in the given shards, one row per shard."""
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        ngrams = _BlockNgrams(block.to_pylist()[0], order, shard_count)
        distinct, counts = np.unique(ngrams.in_shards(shards), return_counts=True)
        local_counts = pa.array(counts * ngrams.block["is_counted"], pa.int32())
        shard_ids = ngrams.shards_of(distinct)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        offsets = pa.array(np.append(starts, len(shard_ids)), pa.int32())
        yield pa.record_batch(
            {
                "shard": shard_ids[starts].astype(np.int32),
                "block": np.full(len(starts), ngrams.block["block"]),
                "grams": pa.ListArray.from_arrays(offsets, distinct.view(np.int64)),
                "counts": pa.ListArray.from_arrays(offsets, local_counts),
            }
        )


def _group_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows of the same block into one row before shuffling them back by block."""
    for batch in batches:
        block_ids, addresses, counts = (column.to_numpy() for column in batch.columns)
        starts = np.flatnonzero(np.diff(block_ids, prepend=block_ids[0] - 1))
        runs = [slice(*bounds) for bounds in pairwise([*starts, len(block_ids)])]
        yield pa.record_batch(
            {
                "block": block_ids[starts],
                "address_steps": [
                    _compress_int64(np.diff(addresses[run], prepend=0)) for run in runs
                ],
                "counts": [_compress_int64(counts[run]) for run in runs],
            }
        )


def _corpus_counts(ngrams: _BlockNgrams, matches: pa.Table) -> list[np.ndarray]:
    """Return the corpus count of each n-gram in ``ngrams.by_order``, excluding that occurrence."""
    hashes = np.concatenate(ngrams.by_order)
    sort_idx = _argsort_hashes(hashes)
    sorted_hashes = hashes[sort_idx]
    starts = np.flatnonzero(np.diff(sorted_hashes, prepend=~sorted_hashes[:1]))
    local_counts = np.diff(starts, append=len(sorted_hashes))

    counts = (local_counts - 1) * ngrams.block["is_counted"]
    if len(matches):
        deltas, other_counts = (
            map(_decompress_int64, matches[name].to_pylist())
            for name in matches.column_names[1:]
        )
        addresses = np.concatenate(list(map(np.cumsum, deltas)))
        sizes = np.bincount(ngrams.shards_of(sorted_hashes[starts]))
        indices = (np.cumsum(sizes) - sizes)[
            addresses >> _SLOT_BITS
        ] + addresses % 2**_SLOT_BITS
        counts[indices] += np.concatenate(list(other_counts))
    counts_by_position = np.empty_like(sort_idx)
    counts_by_position[sort_idx] = np.repeat(counts, local_counts)
    return np.split(counts_by_position, np.cumsum(list(map(len, ngrams.by_order)))[:-1])


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Fast ``argsort``: sort with indices packed into the low bits, then break ties by full hash."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    approx_order = (np.sort(packed) & index_mask).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def _score_block(
    ngrams: _BlockNgrams, matches: pa.Table, total_words: int, backoff: float
) -> pa.Table:
    lower_order_counts, *higher_order_counts = _corpus_counts(ngrams, matches)
    frequency = np.maximum(lower_order_counts, 1) / max(
        total_words - ngrams.block["is_counted"], 1
    )
    backoffs = (lower_order_counts == 0).astype(np.int64)
    for context_len, order_counts in enumerate(higher_order_counts, start=1):
        has_context = ngrams.positions >= context_len
        counts = np.zeros_like(lower_order_counts)
        counts[has_context] = order_counts
        seen = np.flatnonzero(counts)
        backoffs += has_context
        backoffs[seen], frequency[seen] = 0, counts[seen] / lower_order_counts[seen - 1]
        lower_order_counts = counts
    scores = np.log10(frequency) + backoffs * math.log10(backoff)
    return pa.table(
        {
            "doc_id": pa.array(ngrams.block["doc_ids"], pa.int64()),
            "n_words": ngrams.lengths,
            "n_backoffs": sum_segments(backoffs, ngrams.lengths),
            "log10_score": sum_segments(scores, ngrams.lengths),
        }
    )


def _compress_int64(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that small values take only a byte or two."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes).ravel().data, level=1)


def _decompress_int64(squeezed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(squeezed), np.uint8).reshape(8, -1)
    return planes.T.ravel().view("<i8")
