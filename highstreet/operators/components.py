"""Connected components by iterative graph contraction.

Edges are partitioned by source node, and each task finds the components of its own edges. These
local clusters become the nodes of a smaller graph, and the process repeats until no edges remain.
Each cluster is labelled by the member with the smallest hash, so every level removes a constant
fraction of the nodes regardless of topology: the number of levels is logarithmic even for a chain.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.operators.batches import BYTES_PER_RUN, coalesce_batches
from highstreet.operators.edges import add_reverse_edges
from highstreet.operators.joins import skew_join
from highstreet.sources.scratch import MaterializedTable, materialize


def connected_components(
    edges: DataFrame, bytes_per_run: int = BYTES_PER_RUN
) -> DataFrame:
    """Return the ``component`` of every ``node`` in a bidirectional edge table.

    Each component is labelled with the id of one of its nodes; which one is unspecified.
    """
    levels = []
    while True:
        find_local_components = partial(
            _find_local_components, level=len(levels), bytes_per_run=bytes_per_run
        )
        local_labels = MaterializedTable(
            edges.select("src", "dst")
            .hint("rebalance", "src")
            .mapInArrow(
                find_local_components, "node long, cluster long, is_home boolean"
            ),
        ).rows
        node_labels = (
            local_labels.where("is_home")
            .groupBy("node")
            .agg(F.min("cluster").alias("component"))
        )
        levels.append(node_labels)
        cluster_edges = (
            skew_join(local_labels, node_labels, "node")
            .where("cluster != component")
            .selectExpr("cluster AS src", "component AS dst")
        )
        contracted = MaterializedTable(
            add_reverse_edges(cluster_edges).distinct(), edges=F.count("*")
        )
        if not contracted.figures["edges"]:
            break
        edges = contracted.rows

    components = levels.pop()
    for node_labels in reversed(levels):
        parent_labels = components.selectExpr(
            "node AS component", "component AS merged"
        )
        components = materialize(
            skew_join(node_labels, parent_labels, "component", "left").select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return components


def _find_local_components(
    batches: Iterable[pa.RecordBatch], level: int, bytes_per_run: int
) -> Iterator[pa.RecordBatch]:
    """Label every node with its local cluster in each size-bounded chunk of a partition's edges."""
    for chunk in coalesce_batches(batches, bytes_per_run):
        endpoints = np.stack([chunk["src"].to_numpy(), chunk["dst"].to_numpy()])
        codes, nodes = pd.factorize(endpoints.ravel())
        hash_order = np.argsort(pd.util.hash_array(nodes + level))
        sources, targets = np.argsort(hash_order)[codes].reshape(endpoints.shape)
        nodes = nodes[hash_order]
        yield pa.record_batch(
            {
                "node": nodes,
                "cluster": nodes[_label_components(sources, targets, len(nodes))],
                "is_home": np.bincount(sources, minlength=len(nodes)) > 0,
            }
        )


def _label_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node index with the smallest index in its component, using union-find."""
    parent = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent
