"""Fixed-size sketches that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets: at most 16 KB per sketch, and a standard error of 0.8%.
_LOG2_BUCKETS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _LOG2_BUCKETS)
