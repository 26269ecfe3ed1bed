"""Functions for timezone-naive timestamps, which are unaffected by the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from highstreet.functions.lists import TIME_SEPARATOR

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY
MICROS_PER_DAY = MINUTES_PER_DAY * 60 * 10**6

# Checks only the yyyy-MM-dd HH:mm:ss format. The later cast rejects dates such as 30 February.
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def strict_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string into a timestamp; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def extract_timestamps(text: Column | str) -> Column:
    """Parse the check-in list elements that match the timestamp format; out-of-range ones are null.

    Equivalent to applying :func:`strict_time` to each matching element, but scans the list once.
    """
    element_pattern = rf"(?:\A|{TIME_SEPARATOR})({_TIMESTAMP_PATTERN})(?=,|\z)"
    return F.regexp_extract_all(text, F.lit(element_pattern), 1).try_cast(
        "array<timestamp_ntz>"
    )


def month_start(time: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def month_index(time: Column | str) -> Column:
    """Return a sequential index that increases by one with each calendar month."""
    return F.year(time) * 12 + F.month(time) - 1


def epoch_days(time: Column) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's date."""
    return F.unix_date(time.cast("date"))


def epoch_micros(time: str) -> Column:
    """Convert the named column to microseconds since 1970-01-01 00:00, ignoring time zones."""
    return F.expr(f"(`{time}` - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MICROSECOND")


def minute_of_day(time: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(time) * 60 + F.minute(time)


def minute_of_week(time: Column | str) -> Column:
    """Return the number of whole minutes since Monday 00:00."""
    return F.weekday(time) * MINUTES_PER_DAY + minute_of_day(time)
