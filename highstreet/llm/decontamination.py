"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item has low similarity to a long document that contains it, so the metric is containment:
the fraction of the item's shingles found in the document. Items are partitioned by shingle count,
in powers of two. Each partition has its own bottom-k MinHash sketch length, which exceeds the
number of missing shingles allowed for its largest item, so there are no false negatives. A
document's sketch only keeps hashes up to the maximum required by the partitions whose items it is
long enough to contain. Candidate pairs with enough matching hashes are verified against their full
shingle sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.llm.corpus import (
    read_corpus_table,
    read_documents,
    row_key,
    stored,
    text_or_empty,
)
from highstreet.llm.words import let, tokenize_words, shingle_hashes
from highstreet.operators.joins import skew_join

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MAX_BROADCAST_ENTRIES = 2_000_000

# Extra hashes beyond the minimum sketch length, so one shared phrase does not produce a candidate.
_EXTRA_HASHES = 2
# Shingles shared by more items than this (e.g. instruction boilerplate) are added to a sketch last.
_COMMON_SHINGLE_ITEMS = 16


@dataclass(frozen=True)
class _ItemIndex:
    """Index of distinct benchmark ``items``, their sketch ``entries`` and size partition stats."""

    items: DataFrame
    entries: DataFrame
    partitions: list[Row]


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return the document ``key`` and ``item_id`` pairs with ``containment >= min_containment``.

    Words are case-insensitive alphanumeric sequences. An item without words matches nothing, and
    one shorter than a shingle matches only documents with exactly the same words. Items that share
    an ID are searched separately, and the highest containment is kept. Item sketches are broadcast
    up to ``max_broadcast_entries`` hashes; larger indexes use a sort-merge join.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    shingles = shingle_hashes(tokenize_words(text_or_empty()), shingle_words)
    index = _index_items(benchmark, shingles, min_containment)
    candidates = stored(
        _find_candidates(docs, shingles, index, max_broadcast_entries)
    ).rows

    candidate_docs = skew_join(docs.select(row_key(), "text"), candidates, "key")
    doc_shingles = candidate_docs.select(
        "key", F.explode(F.array_distinct(shingles)).alias("shingle")
    )
    candidate_pairs = candidates.select("key", F.explode("items").alias("item"))
    item_shingles = skew_join(candidate_pairs, index.items, "item").select(
        "key", "item", "size", "needed", F.explode("shingles").alias("shingle")
    )
    return (
        item_shingles.join(doc_shingles, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "size", "needed")
        .agg(F.count("*").alias("shared"))
        .filter("shared >= needed")
        .groupBy("key", "item.item_id")
        .agg(F.max(F.col("shared") / F.col("size")).alias("containment"))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return a ``contaminated`` flag and the matching ``item_ids`` for each row.

    ``containment`` is the maximum over the matching items, or 0 for a clean row. ``options`` are
    passed to :func:`find_contained_items`.
    """
    matches = (
        find_contained_items(docs, benchmark, **options)
        .groupBy("key")
        .agg(
            F.max("containment").alias("best"),
            F.collect_list(F.struct("item_id")).alias("items"),
        )
    )
    return skew_join(docs.select(row_key()), matches, "key", "left").select(
        "key.doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("best", F.lit(0.0)).alias("containment"),
        F.coalesce(F.array_sort("items.item_id"), F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows matched by :func:`find_contained_items`, preserving duplicates among the rest."""
    matched_keys = stored(
        find_contained_items(docs, benchmark, **options).select("key").distinct()
    ).rows
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    return skew_join(keyed_docs, matched_keys, "key", "left_anti").select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def _index_items(
    benchmark: DataFrame, shingles: Column, min_containment: float
) -> _ItemIndex:
    def min_overlap(shingle_count: Column) -> Column:
        return F.ceil(
            shingle_count * F.lit(min_containment).cast("decimal(10, 9)")
        ).cast("bigint")

    item_size = F.col("size")
    item_key = F.struct("item_id", F.xxhash64("text").alias("digest")).alias("item")
    items = stored(
        benchmark.select("item_id", "text")
        .distinct()
        .select(item_key, F.array_distinct(shingles).alias("shingles"))
        .withColumn("size", F.size("shingles"))
        .withColumn("needed", min_overlap(item_size))
    ).rows

    item_shingles = items.select(
        "item", "size", "needed", F.explode("shingles").alias("shingle")
    )
    is_common = (F.count("*") > _COMMON_SHINGLE_ITEMS).alias("is_common")
    rank_window = Window.partitionBy("item").orderBy("is_common", "shingle")
    size_bound = F.pow(2, F.ceil(F.log2(item_size))).cast("bigint")
    sketch_size = F.least(
        item_size, size_bound - min_overlap(size_bound) + 1 + _EXTRA_HASHES
    )
    entries = stored(
        skew_join(
            item_shingles, item_shingles.groupBy("shingle").agg(is_common), "shingle"
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= sketch_size)
        .withColumns(
            {
                "size_bound": size_bound,
                "min_agreeing": sketch_size - item_size + F.col("needed"),
            }
        )
    ).rows

    partition_stats = entries.groupBy("size_bound").agg(
        F.min("needed").alias("least_size"),
        F.max("shingle").alias("ceiling"),
        F.count("*").alias("entries"),
    )
    return _ItemIndex(items, entries, partition_stats.collect())


def _find_candidates(
    docs: DataFrame, shingles: Column, index: _ItemIndex, max_broadcast_entries: int
) -> DataFrame:
    """Return the candidate ``items`` with enough matching sketch hashes per document ``key``."""

    def build_sketch(hashes: Column) -> Column:
        hash_threshold = F.when(F.lit(False), F.lit(None).cast("bigint"))
        for stats in sorted(
            index.partitions, key=lambda stats: stats["ceiling"], reverse=True
        ):
            hash_threshold = hash_threshold.when(
                F.size(hashes) >= stats["least_size"], stats["ceiling"]
            )
        return let(
            hash_threshold,
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )

    can_broadcast = (
        sum(stats["entries"] for stats in index.partitions) <= max_broadcast_entries
    )
    entries = (
        F.broadcast(index.entries) if can_broadcast else index.entries.hint("merge")
    )
    sketches = docs.select(row_key(), let(shingles, build_sketch).alias("sketch"))
    probes = sketches.select("key", F.explode_outer("sketch").alias("shingle"))
    return (
        skew_join(probes, entries, "shingle")
        .groupBy("key", "item", "min_agreeing")
        .agg(F.size(F.collect_set("shingle")).alias("agreeing"))
        .filter("agreeing >= min_agreeing")
        .groupBy("key")
        .agg(F.collect_list("item").alias("items"))
    )
