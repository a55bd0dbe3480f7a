"""Helpers that apply the same operation to many columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.sql import finite_or_null, quoted, text


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing NaN and infinite values with null."""
    return df.withColumns({name: F.expr(finite_or_null(name)) for name in columns})


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all of ``columns`` are finite numbers."""
    return df.filter(
        " AND ".join(f"{finite_or_null(name)} IS NOT NULL" for name in columns)
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value: the ``keep`` columns, the column name as ``measure``, and ``value``."""
    stack_args = ", ".join(f"{text(name)}, {finite_or_null(name)}" for name in columns)
    stack_sql = f"stack({len(columns)}, {stack_args}) AS (measure, value)"
    return df.selectExpr(*map(quoted, keep), stack_sql).filter("value IS NOT NULL")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
    label: str = "measure",
) -> DataFrame:
    """Compute the same aggregates for many columns in one pass, returning one row per group and column.

    ``statistics`` maps a quoted column name to named SQL aggregates. The table is aggregated in wide format and
    only the result is unpivoted, so a column without values still gets a row. Rows with a null in ``by``
    are dropped.
    """

    def struct_sql(name: str) -> str:
        fields = {label: text(name), **statistics(quoted(name))}
        return (
            "named_struct("
            + ", ".join(f"{text(key)}, {sql}" for key, sql in fields.items())
            + ")"
        )

    grouped = df.dropna(subset=list(by)).groupBy(*by) if by else df
    stats_array = F.expr(f"array({', '.join(map(struct_sql, columns))}) AS _rows")
    return grouped.agg(stats_array).selectExpr(*map(quoted, by), "inline(_rows)")
