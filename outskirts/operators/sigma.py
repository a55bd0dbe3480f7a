"""Z-scores and sigma rules, which flag values many standard deviations from their column's mean as outliers.

Non-finite values are ignored, and the population standard deviation is used. A constant column has null z-scores.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.functions.sql import TOLERANCE, double, finite_or_null, quoted, text
from outskirts.operators.columnwise import (
    nullify_non_finite,
    unpivot_finite_values,
    aggregate_per_column,
)
from outskirts.operators.joins import join_lookup, with_statistics
from outskirts.scratch import checkpointed

# The 95th percentile of the chi-squared distribution with two degrees of freedom.
JARQUE_BERA_LIMIT = 5.991


def zscore_threshold_sql(zscore_expr: str, sigmas: float) -> str:
    """Return a SQL predicate that is true where the absolute z-score is at least ``sigmas``."""
    return f"abs({zscore_expr}) + {TOLERANCE} >= {double(sigmas)}"


def moment_aggregates(column: str) -> dict[str, str]:
    """Return the SQL aggregate expressions used by :func:`moments`."""
    return {
        "n": f"count({column})",
        "mean": f"avg({column})",
        # Merging partial aggregates can give a constant column a tiny nonzero standard deviation.
        "std": f"if(min({column}) = max({column}), 0, stddev_pop({column}))",
        "min_value": f"min({column})",
        "max_value": f"max({column})",
    }


def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean``, ``std``, ``min_value`` and ``max_value`` per group and ``measure``."""
    return aggregate_per_column(
        nullify_non_finite(df, columns), columns, moment_aggregates, by
    )


def merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Merge the :func:`moments` of a few disjoint subsets into overall moments per ``measure``."""
    window = Window.partitionBy("measure")
    overall_mean = F.try_divide(
        F.sum(F.expr("n * mean")).over(window), F.sum("n").over(window)
    )
    variance = (
        "try_divide(sum(n * (std * std + (mean - _mean) * (mean - _mean))), sum(n))"
    )
    return (
        partial_moments.withColumn("_mean", overall_mean)
        .groupBy("measure")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("max(_mean) AS mean"),
            F.expr(f"if(min(min_value) = max(max_value), 0, sqrt({variance})) AS std"),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
        )
    )


def compute_normality_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`moments` and the Jarque-Bera test. ``is_normal`` is true if the test passes at the 5% level."""

    def build_aggregates(column: str) -> dict[str, str]:
        is_non_constant = f"min({column}) < max({column})"
        return {
            **moment_aggregates(column),
            "skewness": f"if({is_non_constant}, skewness({column}), NULL)",
            "excess_kurtosis": f"if({is_non_constant}, kurtosis({column}), NULL)",
        }

    return (
        aggregate_per_column(
            nullify_non_finite(df, columns), columns, build_aggregates, by
        )
        .withColumn(
            "jarque_bera",
            F.expr("n / 6 * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4)"),
        )
        .withColumn(
            "is_normal",
            F.expr(f"coalesce(jarque_bera <= {double(JARQUE_BERA_LIMIT)}, false)"),
        )
    )


def with_zscores(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``z_<column>`` for each of the columns."""
    agg_exprs, zscore_exprs = [], []
    for index, name in enumerate(columns):
        value = finite_or_null(name)
        agg_exprs += [
            F.expr(f"{moment_aggregates(value)[stat]} AS _{stat}{index}")
            for stat in ("mean", "std")
        ]
        zscore_exprs.append(
            f"try_divide({value} - _mean{index}, _std{index}) AS {quoted(f'z_{name}')}"
        )
    df_with_stats = with_statistics(df, df.groupBy(*by).agg(*agg_exprs), by)
    return df_with_stats.selectExpr(*map(quoted, df.columns), *zscore_exprs)


def sigma_outliers(
    df: DataFrame,
    columns: Sequence[str],
    sigmas: float = 2,
    keep: Sequence[str] = (),
    by: Sequence[str] = (),
    only_normal: bool = False,
) -> DataFrame:
    """Return the values at least ``sigmas`` standard deviations from their group's mean, with their z-score ``z``.

    With ``only_normal``, columns that fail the test in :func:`compute_normality_stats` produce no outliers.
    """
    statistics = (
        compute_normality_stats(df, columns, by).filter("is_normal")
        if only_normal
        else moments(df, columns, by)
    )
    join_keys = [*by, "measure"]
    values = unpivot_finite_values(df, columns, keep=[*keep, *by])
    return (
        join_lookup(
            values,
            statistics.select(*join_keys, "mean", "std"),
            join_keys,
            at_most=None if by else len(columns),
        )
        .select(
            *keep, *join_keys, "value", F.expr("try_divide(value - mean, std) AS z")
        )
        .filter(zscore_threshold_sql("z", sigmas))
    )


def sigma_clip(df: DataFrame, columns: Sequence[str], sigmas: float = 3) -> DataFrame:
    """Apply sigma clipping until no more values are removed, so extreme outliers do not mask smaller ones.

    Returns one row per ``measure``: the number of ``rounds`` that removed values, ``n_kept``, ``n_removed`` and
    the moments of the retained values. ``df`` is scanned once to compute value counts. The retained values always
    form a single interval, so each iteration is a small aggregation over those counts.
    """
    if sigmas <= 1 + TOLERANCE:
        raise ValueError(
            f"sigmas must exceed 1, or every value could be removed; got {sigmas}"
        )
    counts = checkpointed(
        unpivot_finite_values(df, columns).groupBy("measure", "value").count()
    )
    history = {name: [] for name in columns}
    pending = dict.fromkeys(columns, ("true", 0.0))
    while pending:
        measure_specs, pending = pending, {}
        for stats in _moments_from_counts(counts, measure_specs):
            condition, centre = measure_specs[stats.measure]
            if (
                stats.min_value < stats.max_value
                and math.inf > abs(stats.mean - centre) > 100 * stats.std
            ):
                # The sum of squares loses precision when the centre is this far from the mean. Recentre and retry.
                pending[stats.measure] = condition, stats.mean
                continue
            history[stats.measure].append(stats)
            max_deviation = max(
                stats.max_value - stats.mean, stats.mean - stats.min_value
            )
            if stats.std and max_deviation / stats.std + TOLERANCE >= sigmas:
                in_range = f"value BETWEEN {double(stats.min_value)} AND {double(stats.max_value)}"
                is_outlier = zscore_threshold_sql(
                    f"(value - {double(stats.mean)}) / {double(stats.std)}", sigmas
                )
                pending[stats.measure] = f"{in_range} AND NOT {is_outlier}", stats.mean

    def build_summary_row(name: str) -> tuple:
        if not history[name]:
            return name, 0, 0, 0, None, None, None, None
        _, n_kept, *final_moments = history[name][-1]
        return (
            name,
            len(history[name]) - 1,
            n_kept,
            history[name][0].n - n_kept,
            *final_moments,
        )

    schema = """measure string, rounds int, n_kept bigint, n_removed bigint, mean double, std double,
                min_value double, max_value double"""
    return literal_rows(df.sparkSession, map(build_summary_row, history), schema)


def _moments_from_counts(
    counts: DataFrame, measure_specs: Mapping[str, tuple[str, float]]
) -> list[Row]:
    """Compute :func:`moments` from value counts.

    ``measure_specs`` maps each measure to a SQL filter condition and a centre to subtract before summing.
    """
    filter_cases = " ".join(
        f"WHEN {text(name)} THEN {condition}"
        for name, (condition, _) in measure_specs.items()
    )
    centre_cases = " ".join(
        f"WHEN {text(name)} THEN {double(centre)}"
        for name, (_, centre) in measure_specs.items()
    )
    mean_offset, mean_square = (
        f"sum(count * pow(value - centre, {power})) / sum(count)" for power in (1, 2)
    )
    return (
        counts.filter(f"CASE measure {filter_cases} END")
        .withColumn("centre", F.expr(f"CASE measure {centre_cases} END"))
        .groupBy("measure")
        .agg(
            F.expr("sum(count) AS n"),
            F.expr(
                f"if(min(value) = max(value), min(value), min(centre) + {mean_offset}) AS mean"
            ),
            F.expr(
                f"if(min(value) = max(value), 0, sqrt(greatest({mean_square} - pow({mean_offset}, 2), 0))) AS std"
            ),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
        .collect()
    )
