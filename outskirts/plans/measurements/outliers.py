"""Outlier detection on measurements using IQR fences and z-score (sigma) rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from outskirts.functions.sql import TOLERANCE, quoted
from outskirts.operators import fences, sigma
from outskirts.operators.columnwise import (
    nullify_non_finite,
    unpivot_finite_values,
    aggregate_per_column,
)
from outskirts.operators.fences import INNER, OUTER
from outskirts.operators.joins import join_lookup
from outskirts.operators.quantiles import exact_quantiles
from outskirts.operators.sketches import approx_quartiles
from outskirts.plans.measurements.profile import MEASURES, Measurements
from outskirts.scratch import checkpointed
from outskirts.sources.csv_files import read_csv
from outskirts.sources.tables import read_table


def iqr_bounds(
    spark: SparkSession,
    data_dir: str,
    multipliers: Sequence[float] = (INNER, OUTER),
    source: Measurements = Measurements(),
) -> DataFrame:
    """Compute the lower and upper IQR fences for each measure and multiplier."""
    df, columns, _ = source.read(spark, data_dir)
    return fences.iqr_bounds(df, columns, multipliers)


def iqr_outliers(
    spark: SparkSession,
    data_dir: str,
    multipliers: Sequence[float] = (INNER, OUTER),
    source: Measurements = Measurements(),
) -> DataFrame:
    """Return the values outside their measure's IQR fences, for each multiplier."""
    df, columns, key_columns = source.read(spark, data_dir)
    return fences.iqr_outliers(df, columns, multipliers, keep=key_columns)


def stand_iqr_outliers(
    spark: SparkSession, data_dir: str, k: float = INNER
) -> DataFrame:
    """Return IQR outliers using fences computed per stand and measure."""
    outliers_df = fences.iqr_outliers(
        _read_stand_days(spark, data_dir), MEASURES, k, keep=["row_id"], by=["stand_id"]
    )
    bound_exprs = (
        f"if(abs({name}) <= {TOLERANCE}, 0, {name}) AS {name}"
        for name in ("lower_bound", "upper_bound")
    )
    return outliers_df.selectExpr(
        "row_id", "measure", "stand_id", "value", *bound_exprs, "side"
    )


def approx_iqr_bounds(
    spark: SparkSession, data_dir: str, k: float = INNER, rank_error: float = 0.001
) -> DataFrame:
    """Estimate quartiles and IQR fences with a quantile sketch, and add an exact count of values outside the fences."""
    stand_days_df = nullify_non_finite(_read_stand_days(spark, data_dir), MEASURES)
    quartiles_df = aggregate_per_column(
        stand_days_df,
        MEASURES,
        lambda name: {"n": f"count({name})", **approx_quartiles(name, rank_error)},
    )
    bounds_df = quartiles_df.selectExpr("*", *fences.bound_columns(k))
    return _count_rule_matches(
        stand_days_df,
        MEASURES,
        bounds_df,
        {"n_outside": f"{fences.side()} IS NOT NULL"},
    )


def measurement_zscores(
    spark: SparkSession, data_dir: str, source: Measurements = Measurements()
) -> DataFrame:
    """Return each row's key and the z-score of each measure."""
    df, columns, key_columns = source.read(spark, data_dir)
    return sigma.with_zscores(df, columns).select(
        *map(quoted, key_columns), *(quoted(f"z_{name}") for name in columns)
    )


def sigma_outliers(
    spark: SparkSession,
    data_dir: str,
    only_normal: bool = False,
    source: Measurements = Measurements(),
) -> DataFrame:
    """Return the values at least two standard deviations from their mean, with ``sigma_level`` 2 or 3."""
    df, columns, key_columns = source.read(spark, data_dir)
    outliers_df = sigma.sigma_outliers(
        df, columns, 2, key_columns, only_normal=only_normal
    )
    return outliers_df.withColumn(
        "sigma_level", F.expr(f"if({sigma.zscore_threshold_sql('z', 3)}, 3, 2)")
    )


def normal_column_outliers(
    spark: SparkSession, data_dir: str, source: Measurements = Measurements()
) -> DataFrame:
    """Apply the sigma rules only to the measures that pass the normality test."""
    return sigma_outliers(spark, data_dir, only_normal=True, source=source)


def sigma_clipping(
    spark: SparkSession,
    data_dir: str,
    sigmas: float = 3,
    source: Measurements = Measurements(),
) -> DataFrame:
    """Summarize each measure after iterative sigma clipping converges."""
    df, columns, _ = source.read(spark, data_dir)
    return sigma.sigma_clip(df, columns, sigmas)


def measurement_outlier_report(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    multiline: bool | None = None,
) -> DataFrame:
    """Count outliers per column of a CSV file or directory, for each IQR fence and sigma rule.

    ``columns`` defaults to all numeric columns. Set ``multiline`` explicitly to skip the scan that
    detects multiline fields.
    """
    df = read_csv(spark, path, columns, multiline)
    columns = columns or [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    values_df = checkpointed(df.select(*map(quoted, columns)))
    stats_df = sigma.moments(values_df, columns).join(
        exact_quantiles(values_df, columns), "measure", "left"
    )
    rules = {
        "low_inner": f"{fences.side(INNER)} = 'low'",
        "high_inner": f"{fences.side(INNER)} = 'high'",
        "low_outer": f"{fences.side(OUTER)} = 'low'",
        "high_outer": f"{fences.side(OUTER)} = 'high'",
        "beyond_2_sigma": sigma.zscore_threshold_sql(
            "try_divide(value - mean, std)", 2
        ),
        "beyond_3_sigma": sigma.zscore_threshold_sql(
            "try_divide(value - mean, std)", 3
        ),
    }
    return _count_rule_matches(values_df, columns, stats_df, rules).select(
        "measure", "n", *rules
    )


def _read_stand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stand_days")


def _count_rule_matches(
    df: DataFrame, columns: Sequence[str], stats_df: DataFrame, rules: dict[str, str]
) -> DataFrame:
    """Add one column per rule to ``stats_df``, counting each measure's matching values."""
    # Checkpoint so that the reported thresholds are identical to those used for counting.
    stats_df = checkpointed(stats_df)
    counts_df = (
        join_lookup(
            unpivot_finite_values(df, columns),
            stats_df,
            ["measure"],
            at_most=len(columns),
        )
        .groupBy("measure")
        .agg(*(F.expr(f"count_if({rule}) AS {name}") for name, rule in rules.items()))
    )
    return join_lookup(
        stats_df, counts_df, ["measure"], "left", at_most=len(columns)
    ).fillna(0, list(rules))
