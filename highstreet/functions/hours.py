"""Opening-hour ranges in ``H:m-H:m`` format.

Times of day are integer minutes since midnight, so sums are exact and no time zone applies.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from highstreet.functions.times import MINUTES_PER_DAY

_CLOCK_TIME_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]?\d\z"


def split_time_range(text: Column | str) -> tuple[Column, Column]:
    """Split a range on ``-`` and return the first two parts; a missing part is null."""
    parts = F.split(text, "-")
    return F.get(parts, 0), F.get(parts, 1)


def clock_minutes(text: Column) -> Column:
    """Parse a strict ``H:m`` string into minutes since midnight; null if invalid."""
    hour, minute = (
        F.substring_index(text, ":", index).try_cast("int") for index in (1, -1)
    )
    return F.when(text.rlike(_CLOCK_TIME_PATTERN), hour * 60 + minute)


def format_clock(minutes: Column) -> Column:
    """Format minutes since midnight as ``HH:mm``."""
    hour, minute = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (F.floor(minutes / 60), minutes % 60)
    )
    return F.concat(hour, F.lit(":"), minute)


def minutes_apart(start: Column, end: Column) -> Column:
    """Return the absolute difference in minutes, as used in reports: 17:00 to 02:00 is 15 hours."""
    return F.abs(end - start)


def minutes_forward(start: Column, end: Column) -> Column:
    """Return the duration in minutes, wrapping past midnight: 17:00 to 02:00 is 9 hours."""
    return F.pmod(end - start, F.lit(MINUTES_PER_DAY))
