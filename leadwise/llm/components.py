"""Distributed connected components of an edge list, without collecting the graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadwise.llm.tables import (
    MaterializedTable,
    skew_safe_left_join,
    num_partitions,
    materialize_with_metrics,
)

EDGES_PER_TASK = 1_000_000


def stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract in-memory edges to stars, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[root] < nodes
    return nodes[is_leaf], nodes[root][is_leaf]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        node, root = stars(edges["node"].to_numpy(), edges["root"].to_numpy())
        yield pa.record_batch({"node": node, "root": root})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component.

    The roots themselves have no row in the result.
    """
    return materialize_components(edges, edges_per_task).rows


def materialize_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> MaterializedTable:
    """Compute `connected_components` and return it as a materialized table with metrics.

    Each iteration partitions the edges evenly, regardless of their nodes, and contracts each
    partition to stars. Every node then takes its smallest neighbour as parent, and the edges are
    redirected to the parents, which halves path lengths. The number of edges never grows.
    """
    current_edges = materialize_with_metrics(
        edges.toDF("node", "root").dropna(), "links"
    )
    while True:
        partition_count = num_partitions(current_edges.count, edges_per_task)
        contracted = current_edges.rows.repartition(partition_count).mapInArrow(
            _contract_edges, "node long, root long"
        )
        star_edges = materialize_with_metrics(contracted, "stars")
        if partition_count == 1:
            return star_edges
        min_roots = star_edges.rows.groupBy("node").agg(F.min("root").alias("parent"))
        parents = materialize_with_metrics(min_roots, "parents")
        root_parents = parents._replace(rows=parents.rows.toDF("root", "above"))
        joined = skew_safe_left_join(
            skew_safe_left_join(star_edges.rows, parents, "node", "root"),
            root_parents,
            "root",
            "node",
        )
        if joined.filter("root != parent OR above IS NOT NULL").count() == 0:
            return parents._replace(rows=parents.rows.toDF("node", "root"))
        redirected = joined.selectExpr(
            "if(root = parent, node, parent) AS node", "coalesce(above, root) AS root"
        )
        current_edges = materialize_with_metrics(
            redirected.filter("node != root").distinct(), "links"
        )
