"""Connected components for graphs too large to fit in a single task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.runtime.scratch import Materializer
from rowsmith.runtime.workers import map_batches

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its component, given a materialised edge list.

    Returns the columns ``node`` and ``root``. Roots themselves have no row.

    Edges are partitioned evenly, even those of a high-degree node, and each task contracts its
    partition into stars. Conflicting roots of a node are then linked, and pointer jumping moves
    every node to its root's root, halving long paths. This repeats until convergence.
    """
    edges = edges.toDF("node", "root")
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        partitioned = edges.repartition(num_partitions)
        stars = materialize(
            map_batches(partitioned, _contract_edges, "node long, root long"), "stars"
        )
        if num_partitions == 1:
            return stars
        min_roots = materialize(
            stars.groupBy("node").agg(
                F.min("root").alias("root"), F.max("root").alias("last")
            ),
            "least-roots",
        )
        next_roots = min_roots.select(
            F.col("node").alias("root"), F.col("root").alias("next_root")
        )
        conflicts = min_roots.where(F.col("root") != F.col("last"))
        if conflicts.isEmpty() and min_roots.join(next_roots, "root").isEmpty():
            return min_roots.drop("last")
        root_edges = (
            stars.withColumnRenamed("root", "rival")
            .join(min_roots, "node")
            .where(F.col("rival") != F.col("root"))
            .select("rival", "root")
        )
        edges = materialize(
            min_roots.select("node", "root")
            .union(root_edges)
            .join(next_roots, "root", "left")
            .select("node", F.coalesce("next_root", "root").alias("root"))
            .distinct(),
            "edges",
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, linking each node to the smallest in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})
