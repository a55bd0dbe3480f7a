"""Check whether two point sets are within a given distance without a full pairwise comparison."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts import limits
from outskirts.frames import repartition_for_fanout
from outskirts.operators.density.space import FeatureSpace
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed, checkpoint_with_totals

# Two parts are compared by brute force once that takes at most this many distance computations.
_DIRECT_COMPARISONS = 256
# Computing a distance is much cheaper than sorting a row, so allow this many per row of the task limit.
_COMPARISONS_PER_ROW = 32


def find_pairs_within_distance(
    pairs: DataFrame, points: DataFrame, space: FeatureSpace
) -> DataFrame:
    """Return the pairs of sets ``a`` and ``b`` whose closest points are within the squared distance ``reach``.

    ``points`` lists each distinct ``point`` of each ``set``. Large sets are recursively bisected into parts along
    every axis. A pair of parts is pruned when their bounding boxes are too far apart, and confirms its pair of
    sets when two members are close enough, so only borderline pairs are refined further.
    """
    max_comparisons = _COMPARISONS_PER_ROW * limits.task_rows(pairs)
    unresolved = pairs.selectExpr(
        "a", "b", "reach", "string(a) AS a_parent", "string(b) AS b_parent"
    )
    members = points.selectExpr("string(set) AS parent", "string(set) AS part", "point")
    matches = []
    while True:
        members, n_members = checkpoint_with_totals(members)
        parts = members.groupBy("parent", "part").agg(
            F.expr("count(*) AS size"), space.box()
        )
        candidates, n_candidates, n_comparisons = checkpoint_with_totals(
            _find_candidate_part_pairs(unresolved, parts, n_members, space),
            f"least(comparisons, {max_comparisons + 1})",
        )
        candidates = repartition_for_fanout(
            candidates, n_comparisons // _COMPARISONS_PER_ROW
        )
        if n_comparisons <= max_comparisons:
            return reduce(
                DataFrame.union,
                matches,
                _verify_part_pairs(candidates, members, n_members, space),
            )

        is_small = F.col("comparisons") <= _DIRECT_COMPARISONS
        matches.append(
            checkpointed(
                _verify_part_pairs(
                    candidates.filter(is_small), members, n_members, space
                )
            )
        )
        unresolved = join_lookup(
            candidates.filter(~is_small),
            matches[-1],
            ["a", "b"],
            "left_anti",
            n_candidates,
        ).selectExpr("a", "b", "reach", "a_part AS a_parent", "b_part AS b_parent")
        parts_to_split = unresolved.selectExpr(
            "explode(array(a_parent, b_parent)) AS part"
        ).distinct()
        members = _bisect_parts(
            members,
            parts.join(parts_to_split, "part", "left_semi"),
            2 * n_candidates,
            space,
        )


def _find_candidate_part_pairs(
    unresolved: DataFrame, parts: DataFrame, max_parts: int, space: FeatureSpace
) -> DataFrame:
    """Return the part pairs with boxes within ``reach`` and the ``comparisons`` each needs (0 if already confirmed)."""
    is_confirmed = f"{space.distance('a_box.member', 'b_box.member')} <= reach"
    return (
        _join_both_sides(unresolved, parts, "parent", max_parts)
        .filter(f"{space.gap('a_box', 'b_box')} <= reach")
        .selectExpr(
            "a",
            "b",
            "reach",
            "a_part",
            "b_part",
            f"if({is_confirmed}, 0, double(a_size) * b_size) AS comparisons",
        )
    )


def _verify_part_pairs(
    candidates: DataFrame, members: DataFrame, n_members: int, space: FeatureSpace
) -> DataFrame:
    """Return the pairs of sets ``a`` and ``b`` for which a candidate part pair has two points within ``reach``."""
    point_pairs = _join_both_sides(
        candidates.filter("comparisons > 0"), members.drop("parent"), "part", n_members
    )
    matches = point_pairs.filter(f"{space.distance('a_point', 'b_point')} <= reach")
    return (
        matches.selectExpr("a", "b")
        .union(candidates.filter("comparisons = 0").selectExpr("a", "b"))
        .distinct()
    )


def _bisect_parts(
    members: DataFrame, parts: DataFrame, max_parts: int, space: FeatureSpace
) -> DataFrame:
    """Assign each member of the given parts to a child part keyed by its nearest bounding box corner."""
    corner = space.vector(
        lambda i: f"if(point[{i}] - box.low[{i}] > box.high[{i}] - point[{i}], '1', '0')"
    )
    return join_lookup(
        members, parts.selectExpr("part", "box"), ["part"], at_most=max_parts
    ).selectExpr(
        "part AS parent",
        f"concat(part, '/', array_join({corner}, '')) AS part",
        "point",
    )


def _join_both_sides(
    pairs: DataFrame, lookup: DataFrame, join_key: str, at_most: int
) -> DataFrame:
    for side in ("a", "b"):
        prefixed = lookup.toDF(*(f"{side}_{name}" for name in lookup.columns))
        pairs = join_lookup(pairs, prefixed, [f"{side}_{join_key}"], at_most=at_most)
    return pairs
