"""Edge tables for iterative graph jobs. Edges run from ``src`` to ``dst``, both 64-bit integers."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.session import get_shuffle_partitions
from highstreet.sources.scratch import MaterializedTable

MIN_EDGES_PER_PARTITION = 100_000
EDGES_PER_BLOCK = 4_000_000


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    return edges.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree, as ``degree``, of every ``node`` that has an outgoing edge."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("degree"))


class EdgeIndex:
    """Materialized edges, partitioned once by source and cached so only node state is shuffled.

    A source whose out-degree exceeds the target partition size is a hub. To avoid skew, its edges
    are spread over all partitions and its state is broadcast; there are fewer hubs than partitions.
    If an executor is lost, its cached partitions are recomputed from the materialized edges. Use as
    a context manager to unpersist the cache on exit.
    """

    def __init__(
        self, edges: DataFrame, min_edges_per_partition: int = MIN_EDGES_PER_PARTITION
    ):
        degrees = MaterializedTable(
            out_degrees(edges), total=F.sum("degree"), highest=F.max("degree")
        )
        self.degrees = degrees.rows
        self.edge_count = degrees.figures["total"] or 0

        max_partitions = get_shuffle_partitions(edges.sparkSession)
        partition_size = max(
            math.ceil(self.edge_count / max_partitions), min_edges_per_partition
        )
        # Spark does not treat a single partition as partitioned by source and would reshuffle it.
        num_partitions = max(math.ceil(self.edge_count / partition_size), 2)
        self._hub_edges = None
        if (degrees.figures["highest"] or 0) > partition_size:
            hubs = self.degrees.filter(F.col("degree") > partition_size).collect()
            self._from_hub = F.col("src").isin([hub["node"] for hub in hubs])
            self._hub_edges = (
                edges.filter(self._from_hub)
                .repartition(num_partitions, "dst")
                .persist()
            )
            edges = edges.filter(~self._from_hub)
        self._edges = (
            edges.repartition(num_partitions, "src")
            .sortWithinPartitions("src")
            .persist()
        )
        # Spark only knows the partitioning of a cached DataFrame once the cache is populated.
        self._edges.count()

    def send(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state``, one per ``node``, to that node's outgoing edges.

        A sort-merge join shuffles the state directly to the edge partitions. A broadcast join
        would route it through the driver in every iteration.
        """
        state = state.withColumnRenamed("node", "src")
        messages = self._edges.join(state.hint("merge"), "src")
        if self._hub_edges is None:
            return messages
        hub_state = F.broadcast(state.filter(self._from_hub))
        return messages.unionByName(self._hub_edges.join(hub_state, "src"))

    def __enter__(self) -> "EdgeIndex":
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()
        if self._hub_edges is not None:
            self._hub_edges.unpersist()


def find_outgoing_edge_indices(
    sorted_sources: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the indices of the outgoing edges of ``nodes`` in a task-local sorted source array."""
    starts = np.searchsorted(sorted_sources, nodes, side="left")
    lengths = np.searchsorted(sorted_sources, nodes, side="right") - starts
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )
