"""Outlier detection using the interquartile range (IQR) rule, also known as Tukey's fences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.functions.sql import TOLERANCE, double, quoted
from outskirts.operators.columnwise import unpivot_finite_values
from outskirts.operators.joins import join_lookup
from outskirts.operators.quantiles import exact_quantiles

# Standard IQR multipliers for outliers and extreme outliers.
INNER, OUTER = 1.5, 3.0


def bound_columns(k: float | str) -> list[str]:
    """Return SQL for ``lower_bound`` and ``upper_bound`` from ``q1`` and ``q3``; ``k`` is a number or column name."""
    lower, upper = _bounds(k)
    return [f"{lower} AS lower_bound", f"{upper} AS upper_bound"]


def side(k: float | None = None) -> str:
    """Return SQL that classifies ``value`` as ``low``, ``high``, or null if it is within bounds.

    The bounds are ``k`` IQRs beyond ``q1`` and ``q3``, or ``lower_bound`` and ``upper_bound`` if ``k`` is None.
    """
    lower, upper = ("lower_bound", "upper_bound") if k is None else _bounds(k)
    return side_of("value", lower, upper)


def side_of(value: str, lower: str, upper: str) -> str:
    """Like :func:`side`, but with arbitrary SQL expressions for the value and bounds."""
    return f"CASE WHEN {lower} - {value} > {TOLERANCE} THEN 'low' WHEN {value} - {upper} > {TOLERANCE} THEN 'high' END"


def iqr_bounds(
    df: DataFrame,
    columns: Sequence[str],
    k: float | Sequence[float] = INNER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``q1``, ``q3`` and the bounds ``k`` IQRs beyond them, per group, ``measure`` and multiplier ``k``.

    Without ``by``, a column that has no values gets null bounds.
    """
    multipliers = k if isinstance(k, Sequence) else [k]
    quartiles_df = exact_quantiles(df, columns, {"q1": 0.25, "q3": 0.75}, by)
    if not by:
        measures_df = literal_rows(df.sparkSession, zip(columns), "measure string")
        quartiles_df = measures_df.join(quartiles_df, "measure", "left")
    k_expr = f"explode(array({', '.join(map(double, multipliers))})) AS k"
    return quartiles_df.selectExpr(
        *map(quoted, by), "measure", k_expr, "q1", "q3"
    ).selectExpr("*", *bound_columns("k"))


def find_outliers(
    df: DataFrame,
    columns: Sequence[str],
    bounds_df: DataFrame,
    keep: Sequence[str] = (),
    by: Sequence[str] = (),
    most_bounds: int | None = None,
) -> DataFrame:
    """Return the values outside the given bounds, with their ``side``. A value equal to a bound is not an outlier.

    ``most_bounds`` is the maximum row count of ``bounds_df``, if known.
    """
    values_df = unpivot_finite_values(df, columns, keep=[*keep, *by])
    return (
        join_lookup(
            values_df, bounds_df.drop("q1", "q3"), [*by, "measure"], at_most=most_bounds
        )
        .select(
            *keep,
            *by,
            "measure",
            "k",
            "value",
            "lower_bound",
            "upper_bound",
            F.expr(f"{side()} AS side"),
        )
        .filter("side IS NOT NULL")
    )


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    k: float | Sequence[float] = INNER,
    keep: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values outside their group's IQR bounds, with the ``keep`` columns of their source rows."""
    max_bound_rows = (
        None if by else len(columns) * (len(k) if isinstance(k, Sequence) else 1)
    )
    return find_outliers(
        df, columns, iqr_bounds(df, columns, k, by), keep, by, max_bound_rows
    )


def _bounds(k: float | str) -> tuple[str, str]:
    margin = f"{quoted(k) if isinstance(k, str) else double(k)} * (q3 - q1)"
    return f"(q1 - {margin})", f"(q3 + {margin})"
