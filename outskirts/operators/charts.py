"""Aggregates for box, violin and scatter plots, small enough to plot regardless of the input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts import limits
from outskirts.functions.sql import TOLERANCE, double, finite_or_null, quoted, text
from outskirts.operators import fences
from outskirts.operators.joins import join_lookup
from outskirts.operators.quantiles import exact_quantiles
from outskirts.scratch import checkpointed

# A mean kernel value below this is reported as zero density.
_DENSITY_FLOOR = 1e-12
# Kernel cutoff, in bandwidths. Beyond it a kernel is below 1e-31, too small to change a double that is above the floor.
_KERNEL_REACH = 12


def box_stats(
    df: DataFrame, column: str, by: Sequence[str], k: float = fences.INNER
) -> DataFrame:
    """Compute each group's ``n``, quartiles, whiskers (extremes within the fences) and outlier count ``fliers``."""
    value_counts = checkpointed(_count_values(df, column, by))
    quartiles = exact_quantiles(value_counts, ["value"], by=by, weight="_rows").drop(
        "measure"
    )
    return (
        join_lookup(value_counts, quartiles, by)
        .withColumn("_inside", F.expr(f"{fences.side(k)} IS NULL"))
        .groupBy(*by)
        .agg(
            F.expr("sum(_rows) AS n"),
            *(F.expr(f"max({name}) AS {name}") for name in ("q1", "median", "q3")),
            F.expr("min(value) FILTER (WHERE _inside) AS whisker_low"),
            F.expr("max(value) FILTER (WHERE _inside) AS whisker_high"),
            F.expr("sum(if(_inside, 0, _rows)) AS fliers"),
        )
    )


def kernel_density(
    df: DataFrame, column: str, by: Sequence[str], n_points: int = 100
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` on an evenly spaced grid (``point_index``, ``point``).

    The ``bandwidth`` follows Scott's rule, and the grid extends two bandwidths beyond the extremes. Groups
    with fewer than two distinct values are omitted.
    """
    grids = (
        _select_finite_values(df, column, by)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS _n"),
            F.expr("min(value) AS _min"),
            F.expr("max(value) AS _max"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        )
        .filter("_min < _max AND bandwidth > 0")
        .selectExpr(
            "*",
            "_min - 2 * bandwidth AS _start",
            f"(_max - _min + 4 * bandwidth) / {n_points - 1} AS _step",
        )
    )
    # Co-locate a group's values before exploding to grid points, so that their kernels are pre-aggregated within the task.
    salt = F.expr(f"pmod(hash(value), ceil(_n * {n_points} / {limits.task_rows(df)}))")
    # The minimum value is exploded to the whole grid, so that every point has a row.
    first_index = (
        f"greatest(0, floor((value - {_KERNEL_REACH} * bandwidth - _start) / _step))"
    )
    upper_bound = f"if(value = _min, _max, value) + {_KERNEL_REACH} * bandwidth"
    last_index = f"least({n_points - 1}, ceil(({upper_bound} - _start) / _step))"
    return (
        join_lookup(_count_values(df, column, by), grids, by)
        .repartition(*by, salt)
        .selectExpr(
            "*",
            f"explode(sequence(int({first_index}), int({last_index}))) AS point_index",
        )
        .selectExpr(
            "*",
            "_start + point_index * _step AS point",
            "(point - value) / bandwidth AS _z",
        )
        .groupBy(*by, "point_index", "bandwidth", "point")
        .agg(
            F.expr(
                f"sum(_rows / _n * exp(-_z * _z / 2)) / {double(math.sqrt(2 * math.pi))} AS _height"
            )
        )
        .selectExpr(
            "* EXCEPT (_height)",
            f"if(_height >= {_DENSITY_FLOOR}, _height / bandwidth, 0) AS density",
        )
    )


def scatter_bins(
    df: DataFrame, x_features: Sequence[str], y_feature: str, hue: str, bins: int = 20
) -> DataFrame:
    """Count rows per 2D bin and ``hue``, for one plot per x feature. Reads the ``scaled_`` columns."""

    def bin_sql(feature: str) -> str:
        return f"least(int({bins} * {quoted(f'scaled_{feature}')} + {TOLERANCE}), {bins - 1})"

    stack_args = ", ".join(
        f"{text(feature)}, {bin_sql(feature)}" for feature in x_features
    )
    binned = df.selectExpr(
        f"stack({len(x_features)}, {stack_args}) AS (x_feature, x_bin)",
        f"{bin_sql(y_feature)} AS y_bin",
        quoted(hue),
    )
    return binned.groupBy(*binned.columns).agg(F.count("*").alias("n_rows"))


def _select_finite_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *map(quoted, by), f"{finite_or_null(column)} AS value"
    ).dropna()


def _count_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return (
        _select_finite_values(df, column, by)
        .groupBy(*by, "value")
        .agg(F.count("*").alias("_rows"))
    )
