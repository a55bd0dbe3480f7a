"""Connected components of a graph with bigint nodes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts import limits
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed, checkpoint_with_totals


def connected_components(
    edges: DataFrame, at_most: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edge list ``a``-``b``, using a member node as its ID.

    A large graph is contracted recursively: every node merges into its neighbour with the lowest hash, which
    removes a constant fraction of the nodes even from a long chain (Lacki, Mirrokni and Wlodarczyk, 2018). Once
    the graph fits the per-task row limit, it is solved in memory. ``at_most`` must be a guaranteed upper bound
    on the number of edges; if it is missing or exceeds the limit, the edges are counted.
    """
    edges, limit = edges.selectExpr("a", "b"), limits.task_rows(edges)
    if at_most is None or at_most > limit:
        edges, at_most = checkpoint_with_totals(edges)
    if at_most <= limit:
        return edges.sparkSession.createDataFrame(_local_components(edges.toArrow()))

    node_mapping, n_nodes = checkpoint_with_totals(
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS target"))
    )
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges,
            node_mapping.withColumnRenamed("node", endpoint),
            [endpoint],
            at_most=n_nodes,
        )
        edges = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    contracted = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    contracted_components = connected_components(
        contracted, seed=seed + 1
    ).withColumnRenamed("node", "target")
    expanded = join_lookup(
        node_mapping, contracted_components, ["target"], "left", n_nodes
    )
    return checkpointed(
        expanded.selectExpr("node", "coalesce(component, target) AS component")
    )


def _local_components(edges: pa.Table) -> pa.Table:
    """Compute connected components in memory using vectorised union-find with path compression."""
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        roots = parent[endpoints]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.table({"node": nodes, "component": nodes[parent]})
