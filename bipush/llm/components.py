"""Distributed connected components for graphs too large for a single machine.

Large-star and small-star steps (Kiveris et al., 2014) iteratively link every node to the smallest
node in its component. Each step is a partially aggregated minimum and a join that Spark can split
on skew, so a node with millions of neighbours is never processed by a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, when

from bipush.llm.frames import Store
from bipush.operators.lookups import as_lookup
from bipush.shipping import ship_package

EDGE_SCHEMA = "node bigint, root bigint"

_EDGE_BATCH_SIZE = 1 << 20


def connected_components(
    edges: DataFrame, checkpoint: Store, edges_per_task: int = _EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots have no row.

    ``edges`` has two bigint columns and is undirected. Before each iteration, every task contracts
    its edges locally (about a million), which saves most iterations. Each one is checkpointed.
    """
    ship_package(edges.sparkSession)
    while True:
        edges = checkpoint(edges)
        coalesced = edges.coalesce(edges.count() // edges_per_task + 1)
        edges = checkpoint(coalesced.mapInArrow(_contract_partition, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges)).distinct()


def contract_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edges, given as arrays of shape (2, n), into stars that connect the same nodes."""
    buffer, n_buffered = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        n_buffered += batch.shape[1]
        if n_buffered >= _EDGE_BATCH_SIZE:
            yield _build_stars(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_stars(np.hstack(buffer))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
    )


def _build_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[root]
    return pa.record_batch([nodes[is_leaf], nodes[root][is_leaf]], ["node", "root"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("centre", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    grouped = _symmetrize_edges(edges).groupBy("centre")
    node_stats = grouped.agg(count("*").alias("degree"), F.min("other").alias("least"))
    return (
        node_stats.filter(
            (F.col("degree") > 1) & (F.col("least") < F.col("centre"))
        ).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = as_lookup(
        edges.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("least"))
    )
    root = coalesce("least", "root").alias("root")
    return edges.join(min_neighbours, "root", "left").select("node", root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = as_lookup(edges.groupBy("node").agg(F.min("root").alias("least")))
    node = when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root"))
    return edges.join(min_neighbours, "node").select(
        node.alias("node"), F.col("least").alias("root")
    )
