"""Connected components of a distributed graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalake.operators.relational import aggregate, project
from vitalake.operators.sizing import materialize

EDGE_SCHEMA = "node long, parent long"


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Rewrite undirected ``(node, parent)`` edges so that each parent is its component's smallest node.

    That root node has no row of its own. Each iteration contracts the edges within each partition,
    then replaces every parent with its own parent (pointer jumping), halving long paths. Iterations
    are materialized, so lineage stays short and losing an executor recomputes only one step.
    """
    oriented = project(
        edges, node="greatest(node, parent)", parent="least(node, parent)"
    )
    edges = materialize(oriented)
    partition_cols = ["node", "parent"]
    while (num_partitions := math.ceil(edges.count() / edges_per_task)) > 1:
        star_edges = materialize(
            edges.repartition(num_partitions, *partition_cols).mapInArrow(
                _contract_edges, EDGE_SCHEMA
            )
        )
        # Each node now has at most one edge per partition, so partitioning by node no longer risks skew.
        partition_cols = ["node"]
        parents = aggregate(
            star_edges, "node", above="min(parent)", forked="min(parent) < max(parent)"
        )
        parents = materialize(parents.withColumnRenamed("node", "parent"))
        with_grandparents = star_edges.join(parents, "parent", "left")
        edges = materialize(
            project(
                with_grandparents, "node", parent="coalesce(above, parent)"
            ).distinct()
        )
        if (
            parents.filter("forked").isEmpty()
            and with_grandparents.filter("above IS NOT NULL").isEmpty()
        ):
            return edges
    return materialize(edges.coalesce(1).mapInArrow(_contract_edges, EDGE_SCHEMA))


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a minimal edge set with the same components, linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "parent": nodes[roots[has_parent]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        yield from compute_star_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        ).to_batches()
