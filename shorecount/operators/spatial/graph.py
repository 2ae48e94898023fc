"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shorecount.operators.tables.arrow import to_matrix
from shorecount.operators.tables.joins import join_parent
from shorecount.session import checkpoint


def connected_components(
    edges: DataFrame, links_per_task: int = 2_000_000
) -> DataFrame:
    """Map each ``node`` in the ``(low, high)`` edges to ``root``, the lowest ID in its component.

    Edges are counted and range-partitioned to a bounded size, and each task finds the components
    of its partition. Nodes shared by several partitions connect those components, forming a smaller
    graph that is solved recursively. It shrinks fastest when nearby nodes have similar IDs.
    """
    edges = checkpoint(edges.filter("low != high").distinct())
    num_partitions = -(-edges.count() // links_per_task)
    partitioned = (
        edges.repartitionByRange(num_partitions, "low", "high")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    local_roots = partitioned.mapInArrow(
        _find_partition_components, "node bigint, root bigint"
    )
    if num_partitions <= 1:
        return local_roots

    local_roots = checkpoint(local_roots)
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("low"))
    root_edges = local_roots.join(min_roots, "node").selectExpr("low", "root AS high")
    roots = connected_components(root_edges, links_per_task).withColumnRenamed(
        "node", "low"
    )
    return join_parent(min_roots, roots, ["low"]).selectExpr(
        "node", "nvl(root, low) AS root"
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's component, for nodes ``0 .. num_nodes - 1``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        # Attach each root to its lowest adjacent root, then apply path compression.
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [to_matrix(batch, ["low", "high"]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(-1, 2).T)]
        yield pa.record_batch({"node": nodes, "root": roots})
