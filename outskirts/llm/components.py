"""Distributed connected components for graphs of any size. Edges and labels are never collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.scratch import checkpointed, checkpoint_with_totals


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-root ``node`` of the undirected edges ``a``-``b`` with its ``component`` (the minimum node id).

    In each iteration, every node takes its smallest neighbour as its parent and moves its other edges to that parent;
    the smaller endpoint of each edge is also shortcut to its own parent. This preserves connectivity and converges to
    star graphs in a number of iterations logarithmic in the component size (Liu and Tarjan, 2019). Each node's edges
    are aggregated before the shuffle, and Spark's skew join splits those of high-degree nodes.
    """
    edges = checkpointed(_orient_edges(edges).distinct())
    while True:
        parents = checkpointed(edges.groupBy("a").agg(F.min("b").alias("parent")))
        rewired_edges = (
            edges.join(parents, "a")
            .join(parents.selectExpr("a AS b", "parent AS above_b"), "b", "left")
            .selectExpr(
                "if(b = parent, a, parent) AS a",
                "coalesce(above_b, b) AS b",
                "b != parent OR above_b IS NOT NULL AS moved",
            )
        )
        distinct_edges = (
            _orient_edges(rewired_edges, "moved")
            .groupBy("a", "b")
            .agg(F.every("moved").alias("is_new"))
        )
        edges, _, n_new = checkpoint_with_totals(distinct_edges, "is_new")
        if not n_new:
            return parents.selectExpr("a AS node", "parent AS component")


def _orient_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b", *extra_cols
    )
