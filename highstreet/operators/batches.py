"""Process the rows of a partition in size-bounded chunks."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTES_PER_RUN = 64 * 2**20


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine a partition's Arrow batches into tables of about ``max_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each chunk of a partition.

    This is the map-side combine that streaming joins and deduplication lack. With it, a heavily
    duplicated row is shuffled a few times per task instead of once per copy.
    """
    columns = df.columns

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, BYTES_PER_RUN):
            yield from chunk.group_by(columns, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def is_first_in_batch(digest: Column) -> Column:
    """Return a predicate that is true for the first occurrence of each digest in a batch.

    Use it for map-side deduplication of wide rows, since only the digest is sent to Python.
    """

    @F.pandas_udf("boolean")
    def is_first(digests: pd.Series) -> pd.Series:
        return ~digests.duplicated()

    return is_first.asNondeterministic()(digest)
