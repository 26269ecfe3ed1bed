"""Counter arithmetic and numeric array literals."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_counters(columns: Iterable[str]) -> Column:
    """Sum 32-bit counter columns as ``bigint`` to avoid overflow; null if any is null."""
    return reduce(add, (F.col(name).cast("bigint") for name in columns))


def log_count(count: Column | str) -> Column:
    """Return ``ln(1 + count)``, treating a null or negative count as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal from one JSON string, as ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
