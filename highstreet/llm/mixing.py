"""Mixing sources to target weights by systematic sampling.

The documents of a source are sorted by size and assigned consecutive intervals, each as long as the
expected number of copies. The intervals are shifted by one random offset per source, and a document
is emitted once per integer in its interval. Its copy count is therefore the expected value rounded
up or down, and a source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.functions.numbers import array_literal
from highstreet.llm.corpus import (
    replicate_rows,
    read_documents,
    row_key,
    stored,
    text_or_empty,
)
from highstreet.llm.words import count_whitespace_tokens
from highstreet.operators.joins import skew_join
from highstreet.operators.ranking import number_rows, number_within_groups

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

WEIGHT_CYCLE = (1, 2, 3)
MAX_COPIES = 3

_OFFSET_STEPS = 2**20


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Weight sources by name. ``None`` matches the null source, and unlisted sources get 0."""
    weight = F.when(F.lit(False), 0.0)
    for name, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(name), float(value))
    return lambda sources: sources.withColumn("weight", weight.otherwise(0.0))


def round_robin_weights(cycle: Sequence[float] = WEIGHT_CYCLE) -> Weighting:
    """Assign weights round-robin to the sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cycle_idx = ((F.col("position") - 1) % len(cycle)).cast("int")
        numbered = number_rows(sources, [F.asc_nulls_last("source")])
        return numbered.withColumn("weight", array_literal(cycle, "double")[cycle_idx])

    return assign_weights


def allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated by weight. Each target is capped at ``max_copies``
    times its source's size, and the excess is redistributed while any source is below its cap.
    """
    weight = F.col("weight")
    cap = max_copies * F.col("source_size")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (new_scale,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if new_scale is None or new_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = new_scale


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes and targets are in words. Null is treated as a regular source. A source with no words gets
    a target of 0 and no copies. The plan is deterministic for the same rows and seed. Large sources
    are ordered with a distributed sort, so they are never collected into a single task.
    """
    size = count_whitespace_tokens(text_or_empty()).alias("size")
    doc_sizes = stored(docs.select(row_key(), "source", size)).rows
    source_sizes = stored(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ).rows
    targets = allocate_budget(weighting(source_sizes), budget, max_copies)

    ranked = number_within_groups(
        doc_sizes, ["source"], ["size", F.xxhash64("key", F.lit(seed)), "key"]
    )
    null_safe_key = F.struct("source").alias("stratum")
    joined = skew_join(
        ranked.select("*", null_safe_key),
        targets.select(null_safe_key, "source_size", "target"),
        "stratum",
    )
    copies = F.least(_boundaries_crossed(seed), F.lit(max_copies)).alias("copies")
    return joined.select("key", "source", "size", "source_size", "target", copies)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Replicate the rows of ``docs`` according to :func:`plan_mix`. Copies keep their ids."""
    plan = plan_mix(docs, weighting, budget, max_copies, seed).filter("copies > 0")
    return replicate_rows(
        docs, plan.groupBy("key").agg(F.sum("copies").alias("copies"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix weighted 1, 2, 3, 1, 2, ..."""
    plan = plan_mix(read_documents(spark, data_dir), round_robin_weights())
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _boundaries_crossed(seed: int) -> Column:
    """Count the integer boundaries in each document's sampling interval.

    Expected copies are equal within a source, so the prefix sum reduces to a product. Unlike a
    floating-point running sum, the product does not depend on the partitioning.
    """
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = (
        F.pmod(F.xxhash64("source", F.lit(seed)), _OFFSET_STEPS) + 0.5
    ) / _OFFSET_STEPS
    interval_end = F.col("position") * expected
    interval_start = (F.col("position") - 1) * expected
    return F.floor(interval_end + offset) - F.floor(interval_start + offset)
