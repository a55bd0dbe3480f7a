"""Exact grid-based DBSCAN (Ester et al., 1996; Gan and Tao, 2015).

Grid cells are small enough that all rows in a cell are neighbours. A *dense* cell, one with at least
``min_samples`` rows, therefore contains only core rows and is aggregated into one *unit*, regardless of its
size. Each distinct point in a *sparse* cell is a separate unit. Each unit has a bounded number of neighbouring
units, so the cost is linear: rows are only aggregated and joined to lookups, and clusters are found in the much
smaller graph of cells.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts import limits
from outskirts.frames import repartition_for_fanout
from outskirts.functions.sql import TOLERANCE, double, quoted
from outskirts.operators.columnwise import filter_finite_rows
from outskirts.operators.density.components import connected_components
from outskirts.operators.density.space import FeatureSpace
from outskirts.operators.density.touching import find_pairs_within_distance
from outskirts.operators.joins import join_lookup
from outskirts.operators.ordering import with_global_row_number
from outskirts.scratch import checkpointed, checkpoint_with_totals

RADIUS, MIN_SAMPLES = 0.1, 20
NOISE = -1

_CELL_KEYS = ["group", "grid"]


@dataclass(frozen=True)
class Clustering:
    """The result of :func:`dbscan`."""

    _rows: DataFrame
    _units: DataFrame
    _n_units: int

    def rows(self) -> DataFrame:
        """Return the clustered rows with ``label`` and ``is_core`` added."""
        labelled = join_lookup(
            self._rows, self._units, _CELL_KEYS, at_most=self._n_units
        )
        return labelled.filter("only_point IS NULL OR only_point = point").selectExpr(
            "row.*", "label", "is_core"
        )

    def sizes(self) -> DataFrame:
        """Return ``n_rows`` and ``n_core`` per group and ``label``, without rescanning the input."""
        counts = F.expr("sum(weight) AS n_rows"), F.expr(
            "sum(if(is_core, weight, 0)) AS n_core"
        )
        return (
            self._units.groupBy("group", "label")
            .agg(*counts)
            .selectExpr("group.*", "* EXCEPT (group)")
        )


def dbscan(
    df: DataFrame,
    features: Sequence[str],
    order_by: Sequence[str],
    radius: float | str = RADIUS,
    min_samples: int | str = MIN_SAMPLES,
    by: Sequence[str] = (),
    collapse: bool = False,
) -> Clustering:
    """Cluster the rows whose features are all finite, by Euclidean distance.

    A row is core if at least ``min_samples`` rows, itself included, lie within ``radius``. Clusters are the
    connected components of core rows, numbered from 0 by their first core row in ``order_by``. Any other row
    takes the lowest label among its core neighbours, or ``NOISE`` if it has none.

    ``radius`` and ``min_samples`` may name one of the ``by`` columns to use per-group values. ``df`` is scanned
    several times, so checkpoint it if it is expensive to compute. With ``collapse``, points are deduplicated and
    weighted by count before clustering, which gives the same result faster when there are few distinct points.
    """
    space = FeatureSpace(features)
    radius = f"({_parameter_sql(radius, by)} + {TOLERANCE})"
    min_samples = _parameter_sql(min_samples, by)
    sort_key = (
        quoted(order_by[0])
        if len(order_by) == 1
        else f"struct({', '.join(map(quoted, order_by))})"
    )
    rows = filter_finite_rows(df, features).selectExpr(
        "struct(*) AS row",
        f"struct({', '.join(map(quoted, by))}) AS group",
        f"{space.grid(space.point, radius)} AS grid",
        f"{space.point} AS point",
        f"{sort_key} AS first",
        "1L AS weight",
    )
    points = (
        checkpointed(rows.groupBy(*_CELL_KEYS, "point").agg(*_merge_aggregates()))
        if collapse
        else rows
    )
    units, n_units, n_dense = _units(points, space, radius, min_samples)
    neighbourhoods = join_lookup(
        _find_neighbourhoods(points, units, n_units, n_dense, space),
        units,
        ["unit"],
        at_most=n_units,
    )
    units = checkpointed(
        neighbourhoods.selectExpr("*", f"rows_in_reach >= {min_samples} AS is_core")
    )

    core_units = units.filter("is_core")
    connected = join_lookup(
        core_units,
        _cell_components(points, core_units, n_units, space),
        ["cell"],
        at_most=n_units,
    )
    return Clustering(
        rows,
        _label_units(units, _number_clusters(connected, n_units), n_units),
        n_units,
    )


def snap_to_grid(df: DataFrame, features: Sequence[str], max_error: float) -> DataFrame:
    """Round the features to a grid such that no pairwise distance changes by more than ``max_error``.

    Clustering the output gives a result between the exact clusterings at ``radius - max_error`` and
    ``radius + max_error``, and the number of distinct points no longer grows with the row count.
    """
    step = double(0.999 * max_error / len(features) ** 0.5)
    return df.withColumns(
        {name: F.expr(f"rint({quoted(name)} / {step}) * {step}") for name in features}
    )


def _parameter_sql(value: float | str, by: Sequence[str]) -> str:
    if isinstance(value, str) and value in by:
        return f"group.{quoted(value)}"
    if isinstance(value, str) or value <= 0:
        raise ValueError(
            f"radius and min_samples must be positive or name a 'by' column, not {value!r}"
        )
    return double(value)


def _merge_aggregates() -> tuple[Column, Column]:
    return F.expr("sum(weight) AS weight"), F.expr("min(first) AS first")


def _units(
    points: DataFrame, space: FeatureSpace, radius: str, min_samples: str
) -> tuple[DataFrame, int, int]:
    """Aggregate points into one row per ``unit``, with its ``cell``, ``box``, row count ``weight`` and ``first`` row.

    Return the units, their total count and the number of dense units.
    """
    aggregates = *_merge_aggregates(), space.box()
    cells, n_cells, n_dense = checkpoint_with_totals(
        points.groupBy(*_CELL_KEYS)
        .agg(*aggregates)
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS cell",
            f"weight >= {min_samples} AS is_dense",
        ),
        "is_dense",
    )
    squared_radius = f"{radius} * {radius} AS reach"
    if n_dense == n_cells:
        return cells.selectExpr("*", "cell AS unit", squared_radius), n_cells, n_dense
    sparse_cells = cells.filter("NOT is_dense").selectExpr(
        *_CELL_KEYS, "cell", "is_dense"
    )
    sparse_points = (
        join_lookup(points, sparse_cells, _CELL_KEYS, at_most=n_cells)
        .groupBy(*sparse_cells.columns, "point")
        .agg(*aggregates)
    )
    units = cells.filter("is_dense").unionByName(sparse_points.drop("point"))
    return checkpoint_with_totals(
        units.selectExpr("*", "monotonically_increasing_id() AS unit", squared_radius),
        "is_dense",
    )


def _find_neighbourhoods(
    points: DataFrame, units: DataFrame, n_units: int, n_dense: int, space: FeatureSpace
) -> DataFrame:
    """Return the ``neighbours`` of each ``unit`` and its ``rows_in_reach`` count, which is exact for sparse points.

    Each neighbour is a struct of ``other`` and ``is_sure``. ``is_sure`` is false only for two dense cells whose
    bounding boxes are within the radius while their representative points are not.
    """
    unit_boxes = units.drop("first", "cell")
    max_pairs = n_units * space.cells_in_reach
    repartitioned = repartition_for_fanout(unit_boxes, max_pairs)
    is_partial_overlap = (
        f"b.is_dense AND {space.farthest('a.box.member', 'b.box')} > a.reach"
    )
    is_confirmed = (
        f"{space.distance('a.box.member', 'b.box.member')} <= a.reach AS is_sure"
    )
    neighbour_pairs = (
        space.nearby(repartitioned, unit_boxes, n_units)
        .filter(f"if(a.is_dense, b.is_dense, NOT ({is_partial_overlap}))")
        .selectExpr("a.unit", "b.unit AS other", "b.weight", is_confirmed)
    )

    if 0 < n_dense < n_units:
        # If a sparse point's radius covers only part of a dense cell, compare it with that cell's individual rows.
        partial_overlaps = (
            space.nearby(
                repartitioned.filter("NOT is_dense"),
                unit_boxes.filter("is_dense"),
                n_dense,
            )
            .filter(is_partial_overlap)
            .selectExpr(
                "b.group",
                "b.grid",
                "a.unit",
                "b.unit AS other",
                "a.box.member AS visitor",
                "a.reach",
            )
        )
        neighbour_pairs = neighbour_pairs.union(
            join_lookup(points, partial_overlaps, _CELL_KEYS, at_most=max_pairs)
            .filter(f"{space.distance('visitor', 'point')} <= reach")
            .groupBy("unit", "other")
            .agg(F.expr("sum(weight) AS weight"), F.expr("true AS is_sure"))
        )
    return neighbour_pairs.groupBy("unit").agg(
        F.expr("sum(weight) AS rows_in_reach"),
        F.expr("collect_list(struct(other, is_sure)) AS neighbours"),
    )


def _cell_components(
    points: DataFrame, core_units: DataFrame, n_units: int, space: FeatureSpace
) -> DataFrame:
    """Return the connected ``component`` of every ``cell`` that has a core unit."""
    adjacency = core_units.selectExpr("cell AS a", "reach", "inline(neighbours)")
    candidate_edges, n_candidates, n_unconfirmed = checkpoint_with_totals(
        join_lookup(
            adjacency,
            core_units.selectExpr("unit AS other", "cell AS b"),
            ["other"],
            at_most=n_units,
        )
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "reach", "is_sure")
        .distinct(),
        "NOT is_sure",
    )
    edges = candidate_edges.filter("is_sure").selectExpr("a", "b")
    components = connected_components(edges, at_most=n_candidates)

    # An unconfirmed edge needs verifying only if its cells are not already connected, which is rare.
    unconfirmed = candidate_edges.filter("NOT is_sure")
    if n_unconfirmed:
        for side in ("a", "b"):
            unconfirmed = join_lookup(
                unconfirmed,
                components.toDF(side, f"{side}_component"),
                [side],
                at_most=n_units,
            )
        unconfirmed, n_unconfirmed = checkpoint_with_totals(
            unconfirmed.filter("a_component != b_component")
        )
    if n_unconfirmed:
        endpoints = unconfirmed.selectExpr("explode(array(a, b)) AS set")
        cells = join_lookup(
            core_units.selectExpr(*_CELL_KEYS, "cell AS set"),
            endpoints,
            ["set"],
            "left_semi",
            2 * n_unconfirmed,
        )
        members = (
            join_lookup(points, cells, _CELL_KEYS, at_most=2 * n_unconfirmed)
            .selectExpr("set", "point")
            .distinct()
        )
        components = connected_components(
            edges.union(find_pairs_within_distance(unconfirmed, members, space)),
            at_most=n_candidates,
        )
    return components.toDF("cell", "component")


def _number_clusters(core_units: DataFrame, n_units: int) -> DataFrame:
    """Assign each core unit the cluster ``label`` of its component."""
    if n_units <= limits.task_rows(core_units):
        return (
            core_units.repartition("group")
            .selectExpr("*", "min(first) OVER (PARTITION BY group, component) AS start")
            .selectExpr(
                "unit",
                "dense_rank() OVER (PARTITION BY group ORDER BY start, component) - 1 AS label",
            )
        )
    clusters = checkpointed(
        core_units.groupBy("group", "component").agg(F.expr("min(first) AS start"))
    )
    ordered, _ = with_global_row_number(clusters, ["group", "start", "component"])
    offsets = ordered.groupBy("group").agg(F.expr("min(position) AS offset"))
    labels = join_lookup(ordered, offsets, ["group"]).selectExpr(
        "component", "int(position - offset) AS label"
    )
    return join_lookup(
        core_units.selectExpr("unit", "component"), labels, ["component"]
    ).drop("component")


def _label_units(units: DataFrame, core_labels: DataFrame, n_units: int) -> DataFrame:
    """Assign core units their own ``label``, and other units the lowest among their core neighbours, or ``NOISE``."""
    label_sources = units.selectExpr(
        *_CELL_KEYS,
        "if(is_dense, NULL, box.member) AS only_point",
        "weight",
        "is_core",
        "explode(if(is_core, array(unit), neighbours.other)) AS unit",
    )
    return (
        join_lookup(label_sources, core_labels, ["unit"], "left", n_units)
        .groupBy(*_CELL_KEYS, "only_point", "weight", "is_core")
        .agg(F.expr(f"coalesce(min(label), {NOISE}) AS label"))
    )
