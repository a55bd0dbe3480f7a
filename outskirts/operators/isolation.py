"""Isolation forest (Liu, Ting and Zhou, 2008): outliers are rows isolated by few random splits.

Splits partition the feature space of the full dataset, and every row is counted in every tree. Unlike trees fitted on
samples, these trees therefore cover the most extreme values. The method needs no radius parameter, and its cost does
not grow with the number of features.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.sql import quoted
from outskirts.operators.columnwise import filter_finite_rows, unpivot_finite_values
from outskirts.operators.density.space import FeatureSpace
from outskirts.operators.joins import with_statistics
from outskirts.operators.quantiles import QUARTILES, exact_quantiles, order_statistics
from outskirts.scratch import checkpointed

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REFERENCE_QUANTILES = {"low": 0.0, **QUARTILES, "high": 1.0}


def with_isolation_score(
    df: DataFrame,
    features: Sequence[str],
    n_trees: int = 100,
    depth: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the rows with finite features, adding an anomaly ``score`` from 0 to 1 (higher is more isolated).

    Only quartiles and per-leaf counts are collected to the driver, and neither depends on partitioning. ``df`` is
    scanned several times, so checkpoint it if it is expensive to compute.
    """
    finite_df = filter_finite_rows(df, features)
    point = F.expr(FeatureSpace(features).point)
    quantiles = {
        name: values
        for name, *values in exact_quantiles(
            finite_df, features, _REFERENCE_QUANTILES
        ).collect()
    }
    forest = _IsolationForest(
        np.array(
            [
                quantiles.get(name, [0.0] * len(_REFERENCE_QUANTILES))
                for name in features
            ]
        ),
        n_trees,
        depth,
        seed,
    )

    def count_rows_per_leaf(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_trees, 2**depth), np.int64)
        for batch in batches:
            counts += [
                np.bincount(leaves, minlength=2**depth)
                for leaves in forest.leaves(batch[0])
            ]
        yield pa.record_batch({"leaf": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = finite_df.select(point.alias("point")).mapInArrow(
        count_rows_per_leaf, "leaf bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("leaf").agg(F.sum("n").alias("n")).toArrow()
    leaf_sizes = np.zeros((n_trees, 2**depth))
    leaf_sizes.flat[totals["leaf"].to_numpy()] = totals["n"].to_numpy()
    path_lengths = _relative_path_lengths(leaf_sizes)

    @F.arrow_udf("double")
    def score(points: pa.Array) -> pa.Array:
        return pa.array(
            np.exp2(
                -sum(
                    lengths[leaves]
                    for lengths, leaves in zip(path_lengths, forest.leaves(points))
                )
                / n_trees
            )
        )

    return finite_df.withColumn("score", score(point))


def flag_top_fraction(
    df: DataFrame, column: str, fraction: float, name: str = "is_outlier"
) -> DataFrame:
    """Flag the top ``fraction`` of rows by ``column``, including all ties at the threshold."""
    df = checkpointed(df)
    threshold_df = order_statistics(
        unpivot_finite_values(df, [column]),
        ["measure"],
        {"value": f"n - ceil({fraction!r}BD * n)"},
    )
    with_threshold_df = with_statistics(
        df, threshold_df.agg(F.max("value").alias("_lowest"))
    )
    return with_threshold_df.withColumn(
        name, F.expr(f"({quoted(column)} >= _lowest) IS TRUE")
    ).drop("_lowest")


class _IsolationForest:
    """Complete binary trees in heap order. Each node splits its bounding box at a random threshold on a random axis.

    Features are centered on the median, scaled by the IQR and arcsinh-transformed (roughly logarithmic beyond one IQR),
    so that a single extreme outlier does not dominate the range that splits are sampled from.
    """

    def __init__(self, quantiles: np.ndarray, n_trees: int, depth: int, seed: int):
        low, q1, self.centre, q3, high = quantiles.T
        self.unit = np.where(q3 > q1, q3 - q1, 1)
        self.depth = depth
        self.axes = np.zeros((n_trees, 2**depth), np.int64)
        self.cuts = np.zeros((n_trees, 2**depth))
        rng = np.random.default_rng(seed)
        varying_axes = np.flatnonzero(high > low) if (high > low).any() else [0]
        lows, highs = (
            np.tile(self._compressed(bound), (n_trees, 1, 1)) for bound in (low, high)
        )
        for width in 2 ** np.arange(depth):
            tree, node = np.indices((n_trees, width))
            axes = rng.choice(varying_axes, (n_trees, width))
            thresholds = (
                lows[tree, node, axes]
                + rng.random((n_trees, width)) * (highs - lows)[tree, node, axes]
            )
            self.axes[:, width : 2 * width], self.cuts[:, width : 2 * width] = (
                axes,
                thresholds,
            )
            lows = lows.repeat(2, axis=1)
            highs = highs.repeat(2, axis=1)
            highs[tree, 2 * node, axes] = lows[tree, 2 * node + 1, axes] = thresholds

    def leaves(self, points: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield the leaf index of each point, as one array per tree."""
        flat_values = self._compressed(
            points.flatten().to_numpy().reshape(-1, len(self.centre))
        ).ravel()
        row_offsets = np.arange(len(points)) * len(self.centre)
        for axes, thresholds in zip(self.axes, self.cuts):
            node = np.ones(len(points), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (
                    flat_values[row_offsets + axes[node]] > thresholds[node]
                )
            yield node - len(thresholds)

    def _compressed(self, values: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.arcsinh(np.nan_to_num((values - self.centre) / self.unit))


def _relative_path_lengths(leaf_sizes: np.ndarray) -> np.ndarray:
    """Compute the isolation path length per tree and leaf, normalized by the average path length.

    A split counts only if the sibling node is non-empty. The remaining path length within each leaf is estimated.
    """
    lengths = _mean_path_length(leaf_sizes)
    node_sizes = leaf_sizes
    while node_sizes.shape[1] > 1:
        siblings = node_sizes.reshape(len(leaf_sizes), -1, 2)
        lengths += (
            (siblings[:, :, ::-1] > 0)
            .reshape(node_sizes.shape)
            .repeat(leaf_sizes.shape[1] // node_sizes.shape[1], axis=1)
        )
        node_sizes = siblings.sum(axis=2)
    return lengths / _mean_path_length(np.maximum(node_sizes, 2))


def _mean_path_length(n: np.ndarray) -> np.ndarray:
    """Estimate the mean number of random splits to isolate one of n points, using a harmonic number approximation."""
    return np.where(n > 1, 2 * (np.log(n + 0.5) + np.euler_gamma - 1), 0)
