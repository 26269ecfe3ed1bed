"""Row validity intervals, from the date ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

A null leaves that end of the interval unbounded.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALIDITY_COLUMNS = ("valid_from", "valid_to")


def mark_always_valid(df: DataFrame) -> DataFrame:
    """Give every row an unbounded validity interval."""
    return df.withColumns(dict.fromkeys(VALIDITY_COLUMNS, F.lit(None).cast("date")))


def filter_valid_on(df: DataFrame, as_of_date: date) -> DataFrame:
    """Return the rows valid on ``as_of_date``, dropping ``VALIDITY_COLUMNS``."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_date)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    return df.filter(has_started & not_expired).drop(*VALIDITY_COLUMNS)
