"""Table-level aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute several structs of aggregates in a single pass and return one row per struct."""
    return df.agg(F.array(*agg_structs).alias("summaries")).select(
        F.inline("summaries")
    )
