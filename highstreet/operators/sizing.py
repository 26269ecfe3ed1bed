"""Task sizing for jobs whose rows are much larger in memory than on disk."""

import math
import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from highstreet.session import session_settings, get_shuffle_partitions

BYTES_PER_SMALL_TASK = 8 * 2**20

_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame (the file size for a plain table)."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def limit_task_size(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps task size, so larger ``tables`` produce more tasks.

    Spark sizes tasks by compressed bytes, which greatly underestimates exploded lists and tokenized
    text. Lower limits already set on the session are preserved. See :func:`session_settings` for
    threading caveats.
    """
    spark = tables[0].sparkSession
    max_bytes = BYTES_PER_SMALL_TASK
    settings = {
        name: min(_parse_byte_size(spark.conf.get(name)), max_bytes)
        for name in _TASK_SIZE_CONFIG_KEYS
    }
    target_partitions = math.ceil(2 * sum(map(estimated_bytes, tables)) / max_bytes)
    settings["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), target_partitions
    )
    return session_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
