"""Sliding-window counts and as-of lookups for event timelines with heavily skewed keys.

Each timeline is split into time slices a few window lengths long, and window functions are
partitioned by key and slice. Events are pre-aggregated by timestamp, so a partition's size is
bounded by the distinct timestamps in and around its slice, regardless of the key's event count.
No self-join of events is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highstreet.functions.times import MICROS_PER_DAY, epoch_days, epoch_micros

# Longer slices replicate fewer events across boundaries; shorter ones distribute hot keys better.
_SPANS_PER_SLICE = 4


def sliding_counts(
    event_counts: DataFrame,
    key: str,
    days: int,
    include_start: bool = False,
    look_ahead: bool = False,
) -> DataFrame:
    """Count events in a sliding window around each timestamp, per key.

    ``event_counts`` has one row per ``key`` and timestamp ``at``, with the count in ``events``
    (0 for lookup-only timestamps). The result adds:

    * ``before``: the event count over the preceding ``days``, including the timestamp itself.
      The lower bound is inclusive only with ``include_start``.
    * ``after`` (with ``look_ahead``): the event count over the following ``days``, excluding the
      timestamp itself. The upper bound is inclusive.
    * ``slice`` and ``latest_in_slice``: intermediate columns used by :func:`with_latest_event`.

    Events near a boundary are replicated into the adjacent slice. Each count is the difference of
    two running sums, because Spark updates those incrementally but recomputes a sliding frame for
    every row.
    """
    has_events = F.col("events") > 0
    overlapping_slices = F.sequence(
        _time_slice(days, -days if look_ahead else 0), _time_slice(days, days)
    )
    slices = F.when(has_events, overlapping_slices).otherwise(
        F.array(_time_slice(days))
    )
    slice_window = Window.partitionBy(key, "slice").orderBy("micros")

    def cumulative_count(offset_micros: int) -> Column:
        cumulative_window = slice_window.rangeBetween(
            Window.unboundedPreceding, offset_micros
        )
        return F.zeroifnull(F.sum("events").over(cumulative_window))

    span_micros = days * MICROS_PER_DAY
    window_columns = {
        "before": cumulative_count(0)
        - cumulative_count(-span_micros - 1 if include_start else -span_micros),
        "latest_in_slice": F.max(F.when(has_events, F.col("at"))).over(slice_window),
    }
    if look_ahead:
        window_columns["after"] = cumulative_count(span_micros) - cumulative_count(0)
    return (
        event_counts.withColumn("micros", epoch_micros("at"))
        .withColumn("slice", F.explode(slices))
        .withColumns(window_columns)
        .filter(F.col("slice") == _time_slice(days))
        .drop("micros")
    )


def with_latest_event(
    window_counts: DataFrame, event_counts: DataFrame, key: str, days: int
) -> DataFrame:
    """Add the ``latest`` event time at or before each timestamp to :func:`sliding_counts` output.

    The lookback is unbounded: values from earlier slices are forward-filled using a window over
    one row per slice.
    """
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = (
        event_counts.groupBy(key, _time_slice(days).alias("slice"))
        .agg(F.max(F.when(F.col("events") > 0, F.col("at"))).alias("last_event"))
        .select(
            key, "slice", F.max("last_event").over(preceding_window).alias("carried")
        )
    )
    return (
        window_counts.join(prior_events, [key, "slice"], "left")
        .withColumn("latest", F.coalesce("latest_in_slice", "carried"))
        .drop("slice", "latest_in_slice", "carried")
    )


def _time_slice(days: int, offset_days: int = 0) -> Column:
    return F.floor((epoch_days(F.col("at")) + offset_days) / (days * _SPANS_PER_SLICE))
