"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted sequence of MinHash labels, in which similar sets share long prefixes. A region is a bucket of
labels with the same prefix. Most regions are small at the root depth, so their members are compared pairwise. Oversized
regions are split on longer prefixes until they are small enough, which bounds the number of candidates per node
regardless of how many near-duplicates there are.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from outskirts.llm.shingles import ROOT_DEPTH, TAIL_DEPTH
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed, checkpoint_with_totals

_DEPTH_STEP = 4


@dataclass(frozen=True)
class SearchResult:
    """The candidate ``pairs`` (``a``, ``b``) and the nodes in oversized regions.

    ``crowded`` holds each ``node`` in an oversized region, or is None if there are none. Two nodes that share a root
    key are either a candidate pair or both in ``crowded``.
    """

    pairs: DataFrame
    crowded: DataFrame | None


def search_forest(nodes: DataFrame, leaf_size: int) -> SearchResult:
    """Find candidate pairs from each ``node``'s ``roots`` and ``tails``, splitting regions larger than ``leaf_size``."""
    labels = nodes.selectExpr(
        "node", "inline(arrays_zip(roots, tails)) AS (region, tail)"
    )
    oversized, n_oversized = checkpoint_with_totals(
        _find_oversized_regions(labels, leaf_size)
    )
    labels = join_lookup(labels, oversized, ["region"], "left", at_most=n_oversized)

    preceding_nodes = F.collect_list("node").over(
        _label_order_window().rowsBetween(1 - leaf_size, -1)
    )
    neighbours = labels.filter("crowd IS NULL").select(
        "node", preceding_nodes.alias("before")
    )
    pairs = neighbours.select("node", F.explode("before").alias("other"))
    pairs = pairs.selectExpr("greatest(node, other) AS a", "least(node, other) AS b")
    if not n_oversized:
        return SearchResult(pairs.distinct(), None)
    leaves = _descend_to_leaves(labels.filter("crowd IS NOT NULL"), leaf_size)
    pairs = pairs.union(_longest_prefix_neighbours(leaves)).union(
        _central_neighbours(leaves)
    )
    return SearchResult(pairs.distinct(), leaves.select("node").distinct())


def _label_order_window() -> WindowSpec:
    return Window.partitionBy("region").orderBy("tail", "node")


def _find_oversized_regions(labels: DataFrame, leaf_size: int) -> DataFrame:
    return (
        labels.groupBy("region")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > leaf_size)
    )


def _descend_to_leaves(labels: DataFrame, leaf_size: int) -> DataFrame:
    """Move each label down to the first ``depth`` at which its ``region`` has at most ``leaf_size`` members.

    ``company`` sums the sizes of the oversized regions on the label's path. Regions that are still oversized at the
    maximum depth are salted by node hash.
    """
    labels = labels.selectExpr(
        "*", "region AS root", f"{ROOT_DEPTH} AS depth", "crowd AS company"
    )
    for extra_depth in range(_DEPTH_STEP, TAIL_DEPTH + 1, _DEPTH_STEP):
        prefix = f"xxhash64(region, shiftright(tail, {8 * (TAIL_DEPTH - extra_depth)}))"
        next_level = {
            "region": F.expr(f"if(crowd IS NULL, region, {prefix})"),
            "depth": F.expr(f"if(crowd IS NULL, depth, {ROOT_DEPTH + extra_depth})"),
        }
        labels, n_labels = checkpoint_with_totals(
            labels.withColumns(next_level).drop("crowd")
        )
        labels = join_lookup(
            labels,
            _find_oversized_regions(labels, leaf_size),
            ["region"],
            "left",
            at_most=n_labels // leaf_size,
        )
        labels = labels.withColumn("company", F.expr("company + coalesce(crowd, 0)"))
    salted_region = (
        f"xxhash64(region, pmod(xxhash64(region, node), ceil(crowd / {leaf_size})))"
    )
    return checkpointed(
        labels.withColumn(
            "region", F.expr(f"if(crowd IS NULL, region, {salted_region})")
        )
    )


def _longest_prefix_neighbours(leaves: DataFrame) -> DataFrame:
    """Pair each node with the predecessor that shares the longest prefix with it in any tree."""
    lagged = leaves.withColumn(
        "before", F.lag(F.struct("node", "tail")).over(_label_order_window())
    )
    # The longer the common prefix of two tails, the smaller their XOR.
    closest = F.expr(
        "min_by(before.node, shiftrightunsigned(tail ^ before.tail, 1)) AS b"
    )
    return (
        lagged.filter("before IS NOT NULL")
        .groupBy(F.col("node").alias("a"))
        .agg(closest)
    )


def _central_neighbours(leaves: DataFrame) -> DataFrame:
    """Pair each node with the most central member of each of its oversized root regions.

    Centrality measures how many prefixes a node shares with others. Edited copies are closer to their original than to
    each other, and the original lies on the most populated path of every tree, so one comparison per copy connects the
    whole cluster.
    """
    centrality = leaves.groupBy("node").agg(
        F.sum("company").alias("centrality"), F.collect_list("root").alias("roots")
    )
    members = centrality.select("node", "centrality", F.explode("roots").alias("root"))
    centres = members.groupBy("root").agg(
        F.max(F.struct("centrality", "node")).getField("node").alias("b")
    )
    return (
        join_lookup(leaves.selectExpr("node AS a", "root"), centres, ["root"])
        .filter("a != b")
        .select("a", "b")
    )
