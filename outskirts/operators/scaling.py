"""Min-max scaling, so that features with different units contribute equally to distances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.sql import finite_or_null, quoted
from outskirts.operators.joins import with_statistics


def scaled_column_names(features: Sequence[str]) -> list[str]:
    """Return the names of the columns that scaling adds."""
    return [f"scaled_{name}" for name in features]


def fit_minmax_scaler(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``min_<feature>`` and ``max_<feature>`` per group. The fitted scaler can be stored like any table."""
    min_max_exprs = (
        F.expr(f"{agg_func}({finite_or_null(name)}) AS {quoted(f'{agg_func}_{name}')}")
        for name in features
        for agg_func in ("min", "max")
    )
    return df.groupBy(*by).agg(*min_max_exprs)


def apply_minmax_scaler(
    df: DataFrame, features: Sequence[str], ranges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``scaled_<feature>``, 0 at the fitted minimum and 1 at the maximum, and flag ``out_of_range`` rows.

    Values are not clipped. A feature that was constant during fitting is divided by 1.
    """
    scaled_exprs, out_of_range_conditions = [], []
    for name, scaled_name in zip(features, scaled_column_names(features)):
        value = finite_or_null(name)
        min_col = quoted(f"min_{name}")
        max_col = quoted(f"max_{name}")
        scaled_exprs.append(
            f"({value} - {min_col}) / if({max_col} > {min_col}, {max_col} - {min_col}, 1) AS {quoted(scaled_name)}"
        )
        out_of_range_conditions.append(f"{value} NOT BETWEEN {min_col} AND {max_col}")
    flag_expr = f"({' OR '.join(out_of_range_conditions)}) IS TRUE AS out_of_range"
    return with_statistics(df, ranges, by).selectExpr(
        *map(quoted, df.columns), *scaled_exprs, flag_expr
    )


def minmax_scale(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each feature scaled to the range 0 to 1 within its group. A constant feature becomes 0."""
    return apply_minmax_scaler(
        df, features, fit_minmax_scaler(df, features, by), by
    ).drop("out_of_range")
