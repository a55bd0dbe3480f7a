"""Assign new rows to previously fitted DBSCAN clusters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.frames import repartition_for_fanout
from outskirts.functions.sql import TOLERANCE, double, quoted
from outskirts.operators.columnwise import filter_finite_rows
from outskirts.operators.density.dbscan import MIN_SAMPLES, NOISE, RADIUS, dbscan
from outskirts.operators.density.space import FeatureSpace
from outskirts.operators.density.touching import find_pairs_within_distance
from outskirts.operators.joins import join_lookup
from outskirts.operators.scaling import (
    apply_minmax_scaler,
    fit_minmax_scaler,
    scaled_column_names,
)
from outskirts.scratch import checkpointed, checkpoint_with_totals


@dataclass(frozen=True)
class DensityModel:
    """A fitted scaler, and each distinct scaled core ``point`` of the training rows with its ``label``."""

    features: Sequence[str]
    radius: float
    ranges: DataFrame
    core_points: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        order_by: Sequence[str],
        radius: float = RADIUS,
        min_samples: int = MIN_SAMPLES,
    ) -> "DensityModel":
        """Scale and cluster the rows whose features are all finite."""
        rows = filter_finite_rows(df, features)
        scaled_cols = scaled_column_names(features)
        ranges = checkpointed(fit_minmax_scaler(rows, features))
        labelled = dbscan(
            apply_minmax_scaler(rows, features, ranges),
            scaled_cols,
            order_by,
            radius,
            min_samples,
        ).rows()
        core_points = labelled.filter("is_core").selectExpr(
            f"{FeatureSpace(scaled_cols).point} AS point", "label"
        )
        return cls(features, radius, ranges, core_points.distinct())

    def to_table(self) -> DataFrame:
        """Serialise the model to one table, so it can be saved in a single write partitioned by ``part``."""
        settings = self.ranges.select(
            F.lit("settings").alias("part"),
            F.lit(list(self.features)).alias("features"),
            F.lit(float(self.radius)).alias("radius"),
            F.struct("*").alias("ranges"),
        )
        points = self.core_points.withColumn("part", F.lit("core_points"))
        return settings.unionByName(points, allowMissingColumns=True)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "DensityModel":
        """Load a model from a table produced by :meth:`to_table`."""
        settings = model_df.filter("part = 'settings'")
        features, radius = settings.select("features", "radius").first()
        core_points = model_df.filter("part = 'core_points'").select("point", "label")
        return cls(features, radius, settings.select("ranges.*"), core_points)

    def predict(self, df: DataFrame) -> DataFrame:
        """Assign each row with finite features the lowest ``label`` among core points in its radius, or ``NOISE``."""
        space = FeatureSpace(scaled_column_names(self.features))
        radius = double(self.radius + TOLERANCE)
        grid_expr = f"{space.grid('point', radius)} AS grid"
        # Core points lie in [0, 1], so a row far outside that range is still noise after clamping.
        clamped = space.vector(
            lambda i: f"least(greatest({quoted(space.features[i])}, -2 * {radius}), 1 + 2 * {radius})"
        )
        rows = (
            apply_minmax_scaler(
                filter_finite_rows(df, self.features), self.features, self.ranges
            )
            .selectExpr(
                f"struct({', '.join(map(quoted, df.columns))}) AS row",
                f"{clamped} AS point",
            )
            .selectExpr("*", grid_expr)
        )
        labelled = _label_rows(
            rows, self.core_points.selectExpr("*", grid_expr), space, radius
        )
        return labelled.selectExpr("row.*", "label")


def _label_rows(
    rows: DataFrame, core_points: DataFrame, space: FeatureSpace, radius: str
) -> DataFrame:
    """Label rows per cell where one core point's radius covers all the cell's rows, and per point otherwise."""
    cell_exprs = "*", "0 AS group", f"{radius} * {radius} AS reach"
    row_cells = rows.groupBy("grid").agg(space.box()).selectExpr(*cell_exprs)
    # Core points in the same cell are neighbours, so they share a label.
    core_cells, n_core_cells = checkpoint_with_totals(
        core_points.groupBy("grid", "label")
        .agg(space.box())
        .selectExpr(*cell_exprs, "monotonically_increasing_id() AS cell")
    )
    covers_cell = f"{space.farthest('b.box.member', 'a.box')} <= a.reach"
    cell_pairs, n_pairs = checkpoint_with_totals(
        space.nearby(row_cells, core_cells, n_core_cells).selectExpr(
            "a.grid",
            "b",
            f"min(if({covers_cell}, b.label, NULL)) OVER (PARTITION BY a.grid) AS cell_label",
        )
    )
    unresolved_pairs = cell_pairs.filter("cell_label IS NULL OR b.label < cell_label")
    point_labels = _point_labels(rows, core_points, unresolved_pairs, n_pairs, space)

    rows = join_lookup(
        rows,
        cell_pairs.selectExpr("grid", "cell_label").distinct(),
        ["grid"],
        "left",
        n_pairs,
    )
    rows = join_lookup(rows, point_labels, ["point"], "left")
    return rows.withColumn(
        "label", F.expr(f"coalesce(point_label, cell_label, {NOISE})")
    )


def _point_labels(
    rows: DataFrame,
    core_points: DataFrame,
    cell_pairs: DataFrame,
    max_pairs: int,
    space: FeatureSpace,
) -> DataFrame:
    """Return each distinct ``point`` with the lowest label among paired cells ``b`` with a core point in its radius."""
    probes, n_probes = checkpoint_with_totals(
        join_lookup(
            rows, cell_pairs.selectExpr("grid"), ["grid"], "left_semi", max_pairs
        )
        .selectExpr("grid", "point")
        .distinct()
        .selectExpr("*", "-1 - monotonically_increasing_id() AS a")
    )
    is_confirmed = f"{space.distance('point', 'b.box.member')} <= b.reach"
    candidates = checkpointed(
        join_lookup(
            repartition_for_fanout(probes, n_probes * space.cells_in_reach),
            cell_pairs,
            ["grid"],
            at_most=max_pairs,
        )
        .filter(f"{space.nearest('point', 'b.box')} <= b.reach")
        .selectExpr(
            "a",
            "point",
            "b.cell AS b",
            "b.grid",
            "b.label",
            "b.reach",
            f"{is_confirmed} AS is_sure",
        )
        .selectExpr(
            "*", "min(if(is_sure, label, NULL)) OVER (PARTITION BY a) AS sure_label"
        )
    )
    unconfirmed = candidates.filter("sure_label IS NULL OR label < sure_label")
    targets = join_lookup(
        core_points,
        unconfirmed.selectExpr("grid", "b").distinct(),
        ["grid"],
        at_most=max_pairs,
    )
    point_sets = probes.selectExpr("a AS set", "point").union(
        targets.selectExpr("b", "point")
    )
    confirmed = unconfirmed.join(
        find_pairs_within_distance(unconfirmed, point_sets, space), ["a", "b"]
    )
    return (
        confirmed.unionByName(candidates.filter("is_sure"))
        .groupBy("point")
        .agg(F.expr("min(label) AS point_label"))
    )
