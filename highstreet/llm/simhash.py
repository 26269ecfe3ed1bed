"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is indexed by its two 32-bit segments. Two matching fingerprints differ by at most
half the maximum distance in one segment, so each probes a small Hamming ball around its segments,
and every candidate is then verified on the full distance. Fingerprints are deduplicated first.

A bucket with more entries than a Hamming ball has points is never scanned. Instead, it is probed
with the ball around the other segment. This bounds the work per fingerprint regardless of the size
of its duplicate group.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from highstreet.functions.numbers import array_literal
from highstreet.llm.corpus import (
    replicate_rows,
    read_documents,
    row_key,
    stored,
    text_or_empty,
)
from highstreet.operators.components import connected_components
from highstreet.operators.edges import add_reverse_edges
from highstreet.operators.joins import skew_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SEGMENT_BITS = 32
_SHINGLES_PER_CHUNK = 2**15
_BUCKET_KEY = ["segment", "value"]


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return one ``src``, ``dst`` edge for each pair of fingerprints within ``max_distance``.

    The input fingerprints must be distinct.
    """
    ball_masks = list(_hamming_ball_masks(max_distance))
    entries = _build_index_entries(fingerprints)
    is_oversized = (F.count("*") > len(ball_masks)).alias("is_crowded")
    buckets = stored(entries.groupBy(*_BUCKET_KEY).agg(is_oversized)).rows

    slot = F.when(F.col("is_crowded"), F.col("rest")).otherwise(0)
    index = skew_join(
        entries, buckets.filter("is_crowded"), _BUCKET_KEY, "left"
    ).select(*_BUCKET_KEY, slot.alias("slot"), F.col("fingerprint").alias("dst"))
    masks_within_distance = F.filter(
        array_literal(ball_masks, "bigint"),
        lambda mask: F.bit_count(mask) + F.bit_count("flips") <= max_distance,
    )
    slots = F.when(
        F.col("is_crowded"),
        F.transform(masks_within_distance, lambda mask: mask.bitwiseXOR(F.col("rest"))),
    ).otherwise(F.array(F.lit(0)))
    probes = skew_join(
        _generate_probes(entries, max_distance), buckets, _BUCKET_KEY
    ).select(
        *_BUCKET_KEY,
        "flips",
        F.explode(slots).alias("slot"),
        F.col("fingerprint").alias("src")
    )

    differing_bits = F.col("src").bitwiseXOR(F.col("dst"))
    matches_first_segment = (
        F.bit_count(_split_segments(differing_bits)[0]) <= max_distance // 2
    )
    return (
        skew_join(probes, index, [*_BUCKET_KEY, "slot"])
        .filter(F.bit_count(differing_bits) <= max_distance)
        .filter((F.col("flips") != 0) | (F.col("src") < F.col("dst")))
        .filter((F.col("segment") == 0) | ~matches_first_segment)
        .select("src", "dst")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``.

    The component ID is the smallest ``doc_id`` in the row's connected component, including the row
    itself. It is null only if every ID in the component is null. Texts with no words are matched
    like any other text.
    """
    rows, leaders = _find_leaders(docs, shingle_words, max_distance)
    return skew_join(rows, leaders, "fingerprint").select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group: the smallest ID, with ties broken deterministically."""
    _, leaders = _find_leaders(docs, shingle_words, max_distance)
    leader_keys = leaders.select(F.col("leader").alias("key")).distinct()
    return replicate_rows(docs, leader_keys.withColumn("copies", F.lit(1)))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _find_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return two mappings: row ``key`` to ``fingerprint``, and fingerprint to ``leader`` key."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    rows = stored(docs.select(row_key(), fingerprint)).rows
    nulls_last_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct_fingerprints = stored(
        rows.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("first"))
    ).rows

    edges = find_hamming_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(add_reverse_edges(edges)).withColumnRenamed(
        "node", "fingerprint"
    )
    assignments = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    leaders = assignments.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    return rows, skew_join(assignments, leaders, "component").select(
        "fingerprint", "leader"
    )


def _compute_fingerprint(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _split_segments(bits: Column) -> tuple[Column, Column]:
    return F.shiftrightunsigned(bits, _SEGMENT_BITS), bits.bitwiseAND(
        2**_SEGMENT_BITS - 1
    )


def _hamming_ball_masks(radius: int) -> Iterator[int]:
    """Yield every XOR mask that flips at most ``radius`` bits of a segment."""
    for count in range(radius + 1):
        for bits in combinations(range(_SEGMENT_BITS), count):
            yield sum(1 << bit for bit in bits)


def _build_index_entries(fingerprints: DataFrame) -> DataFrame:
    high, low = _split_segments(F.col("fingerprint"))
    segments = F.stack(F.lit(2), F.lit(0), high, low, F.lit(1), low, high)
    return fingerprints.select(
        "fingerprint", segments.alias("segment", "value", "rest")
    )


def _generate_probes(entries: DataFrame, max_distance: int) -> DataFrame:
    """Generate the buckets each entry probes, limited to values no greater than its own.

    A matching pair that differs by more than half of ``max_distance`` in the first segment must
    differ by less than half in the second.
    """
    radii = max_distance // 2, (max_distance - 1) // 2
    high_masks, low_masks = (
        array_literal(_hamming_ball_masks(radius), "bigint") for radius in radii
    )
    mask = F.explode(F.when(F.col("segment") == 0, high_masks).otherwise(low_masks))
    probe_value = F.col("value").bitwiseXOR(F.col("flips"))
    probes = entries.withColumn("flips", mask).filter(probe_value <= F.col("value"))
    return probes.withColumn("value", probe_value)
