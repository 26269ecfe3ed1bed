"""Joins that stay evenly distributed across the cluster when the join key is skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highstreet.functions.numbers import array_literal
from highstreet.operators.sizing import estimated_bytes
from highstreet.session import get_shuffle_partitions

ROWS_PER_CHUNK = 256
# Below this size, shuffling a table is faster than applying a Bloom filter.
MIN_BYTES_TO_SIFT = 8 * 2**20

# Keys that share a bucket with a hot key are also replicated, adding at most 1/8 overhead.
_BUCKETS_PER_PARTITION = 8
_SIEVE_WORDS = 2**18


def filter_not_null(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any named column, using a filter that supports pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before an operation that multiplies rows.

    Adaptive query execution (AQE) sizes tasks by input bytes. Without an explicit partition count,
    it would coalesce these partitions into a few long-running tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    AQE splits a skewed partition across tasks only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. Neither condition holds in the common
    case of a lookup that was just aggregated by the key. Adding the key's hash to the join keys
    satisfies both without changing the result. Spark can still broadcast a small lookup. The join
    keys must have the same types on both sides.

    Partitions are split by compressed size, which underestimates duplicate rows. Aggregate
    duplicates before the join, or use :func:`salted_join` if they must all be preserved.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(
            lookup_df.withColumn("_key_hash", key_hash), [*join_keys, "_key_hash"], how
        )
        .drop("_key_hash")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on all ``keys_df`` columns.

    Each key sets one bit in a fixed-size broadcast bitmap. A row whose bit is unset has no match.
    ``rows`` is never shuffled. If it is small, all of it is returned as possible matches.
    """
    if estimated_bytes(rows) < MIN_BYTES_TO_SIFT:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), _SIEVE_WORDS)
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    may_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    candidates_df, unmatched_df = (
        joined_df.filter(cond).select(*rows.columns) for cond in (may_match, ~may_match)
    )
    return candidates_df, unmatched_df


def bloom_filter_join(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join of a large table to a much smaller ``keys_df``.

    All columns of ``keys_df`` are join keys. Only the possible matches from
    :func:`split_by_bloom_filter` are shuffled and compared exactly.
    """
    if estimated_bytes(rows) < MIN_BYTES_TO_SIFT:
        return skew_join(rows, keys_df, keys_df.columns, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys_df)
    joined_df = skew_join(candidates_df, keys_df.hint("merge"), keys_df.columns, how)
    return joined_df.unionByName(unmatched_df) if how == "left_anti" else joined_df


def compute_salt_counts(rows: DataFrame, key: str) -> Column:
    """Eagerly count ``rows`` and return an expression for the number of salts each key needs.

    Rows are counted by hash bucket, a few per shuffle partition, so little data is collected to
    the driver.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_buckets = _BUCKETS_PER_PARTITION * num_partitions
    bucket = F.pmod(F.hash(key), num_buckets)
    counts = dict(rows.groupBy(bucket).count().collect())
    rows_per_task = max(sum(counts.values()) / num_partitions, 1)
    salt_counts = (
        math.ceil(counts.get(index, 1) / rows_per_task) for index in range(num_buckets)
    )
    return array_literal(salt_counts, "int")[bucket]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_counts: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting keys with counts from :func:`compute_salt_counts`.

    The salt comes from the row's partition ID. Unlike a hash, it separates duplicate rows, and
    unlike a random number, it is stable across task retries.
    """
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % salt_counts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_counts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def group_sizes(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count per key as ``group_size``."""
    return df.groupBy(*keys).agg(F.count("*").alias("group_size"))


def chunked_join(
    probe_df: DataFrame,
    members_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Run a many-to-many inner join on keys that may be skewed on both sides.

    Both sides must include the :func:`group_sizes` of ``members_df`` and share no other non-key
    columns. Each key's members are salted into chunks of about ``rows_per_chunk``, and each probe
    row is replicated to every chunk of its key. This distributes a hot key across many tasks, while
    a small key has one chunk and needs no replication. Neither side is broadcast, since that would
    undo the distribution.
    """
    num_chunks = F.ceil(F.col("group_size") / rows_per_chunk)
    replicated_df = probe_df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1))
    )
    salted_df = members_df.withColumn(
        "_chunk", F.pmod(F.xxhash64(*salt_by), num_chunks)
    )
    return (
        spread(replicated_df.drop("group_size"), *keys, "_chunk")
        .join(salted_df.drop("group_size").hint("merge"), [*keys, "_chunk"])
        .drop("_chunk")
    )
