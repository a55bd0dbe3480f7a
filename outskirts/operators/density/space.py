"""Spark SQL expressions for points, bounding boxes and grid cells. A point is an array of doubles."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.sql import double, quoted
from outskirts.operators.joins import join_lookup

# Limit the join fan-out: every bounding box is matched with 3 ** dimensions blocks of cells.
_MAX_GRID_DIMENSIONS = 6


@dataclass(frozen=True)
class FeatureSpace:
    """A Euclidean space over feature columns. All distances, including the ``reach`` column, are squared."""

    features: Sequence[str]

    @property
    def point(self) -> str:
        """The SQL expression that combines a row's features into a point."""
        return self.vector(lambda axis: f"double({quoted(self.features[axis])})")

    def vector(self, coordinate_fn: Callable[[int], str]) -> str:
        """Return a SQL array with one expression per axis."""
        return f"array({', '.join(map(coordinate_fn, range(len(self.features))))})"

    def distance(self, a: str, b: str) -> str:
        """Return SQL for the squared distance between two points."""
        return self._squares(lambda i: f"{a}[{i}] - {b}[{i}]")

    def gap(self, a: str, b: str) -> str:
        """Return SQL for the squared distance between two bounding boxes, a lower bound for their points."""
        return self._squares(
            lambda i: f"greatest(0D, {a}.low[{i}] - {b}.high[{i}], {b}.low[{i}] - {a}.high[{i}])"
        )

    def nearest(self, point: str, box: str) -> str:
        """Return SQL for the minimum squared distance from a point to a bounding box."""
        return self._squares(
            lambda i: f"greatest(0D, {point}[{i}] - {box}.high[{i}], {box}.low[{i}] - {point}[{i}])"
        )

    def farthest(self, point: str, box: str) -> str:
        """Return SQL for the squared distance from a point to the farthest corner of a bounding box."""
        return self._squares(
            lambda i: f"greatest({point}[{i}] - {box}.low[{i}], {box}.high[{i}] - {point}[{i}])"
        )

    def box(self) -> Column:
        """Aggregate ``point`` into a bounding box: ``low`` and ``high`` corners and a representative ``member``."""
        low, high, member = (
            self.vector(f"{name}(point[{{}}])".format)
            for name in ("min", "max", "first")
        )
        return F.expr(
            f"named_struct('low', {low}, 'high', {high}, 'member', {member}) AS box"
        )

    def grid(self, point: str, radius: str) -> str:
        """Return SQL for a point's cell coordinates, with cells sized so that all their points are neighbours."""
        if len(self.features) > _MAX_GRID_DIMENSIONS:
            raise ValueError(
                f"Density clustering takes at most {_MAX_GRID_DIMENSIONS} features"
            )
        return self.vector(
            lambda i: f"floor({point}[{i}] * ({double(self._cells_per_radius)} / {radius}))"
        )

    @property
    def cells_in_reach(self) -> int:
        """The maximum number of cells that can contain a point's neighbours, including its own cell."""
        return (2 * math.ceil(self._cells_per_radius) + 1) ** len(self.features)

    def nearby(self, left: DataFrame, right: DataFrame, n_right: int) -> DataFrame:
        """Return the row pairs, as structs ``a`` and ``b``, whose bounding boxes are within ``a.reach`` of each other.

        Each row must have a ``group``, a ``grid`` cell and a ``box`` inside that cell, with few rows per cell.
        Candidates are matched by an equi-join on blocks of cells that are at least one radius wide.
        """
        block_width = math.ceil(self._cells_per_radius)
        offsets = product(("-1", "0", "1"), repeat=len(self.features))
        offsets_sql = ", ".join(f"array({', '.join(offset)})" for offset in offsets)

        # Most candidates fail the distance filter, which is many times faster on flat columns than on nested ones.
        def flatten_box(side: str) -> list[str]:
            return [
                f"box.{corner}[{i}] AS {side}_{corner}{i}"
                for corner in ("low", "high")
                for i in range(len(self.features))
            ]

        box_distance = self._squares(
            lambda i: f"greatest(0D, a_low{i} - b_high{i}, b_low{i} - a_high{i})"
        )
        block = self.vector(lambda i: f"floor(grid[{i}] / {block_width})")
        shifted_block = self.vector(lambda i: f"home[{i}] + shift[{i}]")
        left_blocks = (
            left.selectExpr(
                "struct(*) AS a", *flatten_box("a"), "group", f"{block} AS home"
            )
            .selectExpr("*", f"explode(array({offsets_sql})) AS shift")
            .selectExpr("*", f"{shifted_block} AS block")
        )
        right_blocks = right.selectExpr(
            "struct(*) AS b", *flatten_box("b"), "group", f"{block} AS block"
        )
        pairs = join_lookup(
            left_blocks, right_blocks, ["group", "block"], at_most=n_right
        )
        return pairs.filter(f"{box_distance} <= a.reach").selectExpr("a", "b")

    @property
    def _cells_per_radius(self) -> float:
        # Keep a cell's diagonal slightly below the radius to allow for rounding error.
        return math.sqrt(len(self.features)) / 0.999

    def _squares(self, difference_fn: Callable[[int], str]) -> str:
        return (
            "("
            + " + ".join(
                f"({d}) * ({d})" for d in map(difference_fn, range(len(self.features)))
            )
            + ")"
        )
