"""Forecast monthly check-ins as a per-business level times a shared seasonal factor.

A single business has too few check-ins to estimate seasonality, so it is estimated from site-wide
monthly totals. The level is a seasonally adjusted, exponentially weighted mean. Both are plain
aggregations, so no per-business time series is ever collected.
"""

from datetime import date
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.features.checkins import checkin_events
from highstreet.functions.numbers import array_literal
from highstreet.functions.times import month_index
from highstreet.sources.scratch import materialize
from highstreet.sources.tables import read_for_parsing

FORECAST_START_DATE = date(2023, 7, 1)
HORIZON_MONTHS = 6
MONTHLY_DECAY = 0.85

# Pseudo-count that shrinks the seasonal factor towards 1 for calendar months with few check-ins.
_PRIOR_CHECKINS = 50


def forecast_checkins(
    checkins: DataFrame,
    start_date: date = FORECAST_START_DATE,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast from the month of ``start_date`` for each business with earlier check-ins.

    Actual counts are included for comparison and do not affect the forecast.
    """
    age = start_date.year * 12 + start_date.month - 2 - month_index("checked_in_at")
    monthly = materialize(
        checkin_events(checkins).groupBy("business_id", age.alias("age")).count()
    )
    history = monthly.filter("age >= 0")
    totals = dict(history.groupBy("age").sum("count").collect())
    seasonality = compute_seasonal_factors(totals)
    all_ages = range(max(totals, default=0) + 1)

    exposure = accumulate(
        MONTHLY_DECAY**age * seasonality[age % 12] for age in all_ages
    )
    weighted_sum = F.sum(F.pow(MONTHLY_DECAY, "age") * F.col("count"))
    levels = history.groupBy("business_id").agg(
        (weighted_sum / array_literal(exposure)[F.max("age")]).alias("level")
    )
    return (
        levels.withColumn("age", F.explode(F.sequence(F.lit(-1), F.lit(-horizon))))
        .join(monthly.filter("age < 0"), ["business_id", "age"], "left")
        .select(
            "business_id",
            F.add_months(F.lit(start_date.replace(day=1)), -1 - F.col("age")).alias(
                "month_start"
            ),
            F.zeroifnull("count").alias("actual_count"),
            (F.col("level") * array_literal(seasonality)[F.pmod("age", 12)]).alias(
                "forecast_count"
            ),
        )
    )


def compute_seasonal_factors(totals_by_age: dict[int, int]) -> list[float]:
    """Return the ratio of totals to their centred 12-month moving average, by age modulo 12."""
    totals = [
        totals_by_age.get(age, 0) for age in range(max(totals_by_age, default=0) + 1)
    ]
    moving_avg_weights = np.array([0.5, *[1] * 11, 0.5]) / 12
    observed, expected = np.full((2, 12), float(_PRIOR_CHECKINS))
    for age in range(6, len(totals) - 6):
        observed[age % 12] += totals[age]
        expected[age % 12] += moving_avg_weights @ totals[age - 6 : age + 7]
    return (observed / expected).tolist()


def checkin_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each business's check-ins for July to December 2023, alongside actual counts."""
    return forecast_checkins(read_for_parsing(spark, data_dir, "checkins"))
