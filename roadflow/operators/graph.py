"""Connected components, for grouping linked cameras and jams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import materialize


def node_id(*cols: str) -> Column:
    """Hash the given columns into a node id. Hashing randomizes id order, which keeps the iteration count low."""
    return F.md5(
        F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Map every ``node`` to the ``root`` of its local component within each partition."""

    # Nested so that it is pickled by value and executors do not need the package installed.
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_batches = list(batches)
        if not partition_batches:
            return
        edge_table = pa.Table.from_batches(partition_batches)
        nodes = pc.unique(
            pa.chunked_array(edge_table["a"].chunks + edge_table["b"].chunks)
        ).sort()
        a, b = (pc.index_in(edge_table[side], nodes).to_numpy() for side in "ab")
        root = np.arange(len(nodes))
        while (unmerged := root[a] != root[b]).any():
            a, b = root[a[unmerged]], root[b[unmerged]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
        yield pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])

    return edges.select("a", "b").mapInArrow(find_roots, "node string, root string")


def connected_components(edges: DataFrame, locality: str = "a") -> DataFrame:
    """Label every ``node`` of the undirected edges ``a``-``b`` with the smallest node id in its ``component``.

    Each task contracts the edges in its partition. Nodes shared across partitions connect the local
    components, forming a much smaller graph for the next iteration. The result is independent of
    partitioning, so oversized partitions can be split, and neither a high-degree node nor a giant
    component has to fit in one task. ``locality`` names a column whose value adjacent nodes tend to
    share; partitioning by it lets the first iteration do nearly all the work.
    """
    labels_by_iteration = []
    while True:
        local_roots = materialize(
            _contract_partitions(edges.hint("rebalance", locality))
        )
        min_roots = local_roots.groupBy("node").agg(F.min("root").alias("component"))
        labels_by_iteration.append(min_roots)
        cross_edges = local_roots.join(min_roots, "node").filter(
            F.col("root") != F.col("component")
        )
        edges = materialize(
            cross_edges.select(
                F.col("root").alias("a"), F.col("component").alias("b")
            ).distinct()
        )
        locality = "a"
        if edges.isEmpty():
            break

    labels = labels_by_iteration.pop()
    for earlier_labels in reversed(labels_by_iteration):
        # Materialize first: Spark only splits a giant component's skewed join if the other side is not an aggregate.
        later_labels = materialize(
            labels.select(
                F.col("node").alias("component"), F.col("component").alias("merged")
            )
        )
        relabelled = earlier_labels.join(later_labels, "component", "left")
        labels = relabelled.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, locality: str = "a"
) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges, locality).withColumnRenamed("node", node_col)
    return nodes.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
