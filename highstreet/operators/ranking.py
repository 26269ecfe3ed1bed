"""Top-k selection and row numbering that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highstreet.functions.numbers import array_literal
from highstreet.operators.joins import compute_salt_counts, salted_join
from highstreet.sources.scratch import materialize

Order = Sequence[Column | str]

# Spark documents monotonically_increasing_id as the partition ID above a 33-bit row number.
_ROW_BITS = 33
_ENTRIES_PER_PAGE = 16


def descending_score_order(df: DataFrame, score: Column) -> list[Column]:
    """Return sort expressions for descending score, with nulls last.

    Ties are broken by all columns from left to right, so the rows at a cutoff are deterministic.
    """
    return [score.desc_nulls_last(), *map(F.asc_nulls_last, df.columns)]


def top_k(df: DataFrame, score: Column, k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by :func:`descending_score_order`."""
    return df.orderBy(*descending_score_order(df, score)).limit(k)


def numbered_top_k(df: DataFrame, score: Column, k: int) -> DataFrame:
    """Return :func:`top_k` with a 1-based ``position``.

    The numbering relies on the limit leaving all rows in a single partition.
    """
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return top_k(df, score, k).withColumn("position", position)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``position``.

    Below the window group limit threshold, Spark limits each group to ``k`` rows per task before
    the shuffle, so a skewed group never lands in one partition in full. For larger ``k``, rows are
    numbered using range partitioning.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k < int(threshold):
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked_df = df.withColumn("position", F.row_number().over(window))
    else:
        ranked_df = number_within_groups(df, keys, order)
    position = F.col("position")
    return ranked_df.filter(position <= k).withColumn("position", position.cast("int"))


def number_rows(df: DataFrame, order: Order) -> DataFrame:
    """Add ``position``, a global 1-based row number in ``order``.

    Each range partition of a distributed sort numbers its own rows. Only the per-partition row
    counts are collected to the driver and sent back as offsets.
    """
    sorted_df = _sort_into_ranges(df, order)
    sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    first_position = array_literal(offsets, "bigint")[F.col("_range")]
    return sorted_df.select(
        *df.columns, (first_position + F.col("_row")).alias("position")
    )


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add ``position``, a 1-based row number within each group, for groups of any size.

    A large group spans many range partitions of a distributed sort. The only window function runs
    over the group's row counts, of which there is at most one per partition.
    """
    sorted_df = _sort_into_ranges(df, [*keys, *order]).withColumn(
        "_group", F.struct(*keys)
    )
    running_count = F.sum("_size").over(Window.partitionBy("_group").orderBy("_range"))
    offsets_df = (
        sorted_df.groupBy("_group", "_range")
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(
            "_group", "_range", (running_count - F.col("_last_row")).alias("_offset")
        )
    )
    joined_df = sorted_df.join(offsets_df, ["_group", "_range"])
    return joined_df.select(
        *df.columns, (F.col("_offset") + F.col("_row")).alias("position")
    )


def join_leading(
    requests_df: DataFrame,
    entries_df: DataFrame,
    keys: Sequence[str],
    order: Order,
    depth: Column,
) -> DataFrame:
    """Join each request to only the first ``depth`` entries for its key.

    ``depth`` is an expression over the request columns and must be at least 1. Entries are joined
    by page, so the cost scales with the requested depths rather than the number of entries per key.
    Frequently requested pages are salted.
    """

    def get_page_number(position: Column) -> Column:
        return F.floor((position - 1) / _ENTRIES_PER_PAGE)

    def build_page_key(page_number: Column) -> Column:
        return F.struct(*keys, page_number.alias("number"))

    ranked_df = number_within_groups(entries_df, keys, order)
    pages_df = ranked_df.withColumn(
        "_page", build_page_key(get_page_number(F.col("position")))
    ).drop(*keys)
    page_keys = F.transform(
        F.sequence(F.lit(0), get_page_number(depth)), build_page_key
    )
    page_requests_df = materialize(
        requests_df.withColumn("_page", F.explode(page_keys))
    )
    return (
        salted_join(
            page_requests_df,
            pages_df,
            "_page",
            compute_salt_counts(page_requests_df, "_page"),
        )
        .filter(F.col("position") <= depth)
        .drop("_page", "position")
    )


def _sort_into_ranges(df: DataFrame, order: Order) -> DataFrame:
    """Sort and add each row's partition ID (``_range``) and index in that partition (``_row``).

    The result is materialized because range partition boundaries vary between executions.
    """
    indexed_df = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    return indexed_df.select(
        *df.columns,
        F.shiftright("_id", _ROW_BITS).cast("int").alias("_range"),
        F.col("_id").bitwiseAND(2**_ROW_BITS - 1).alias("_row"),
    )
