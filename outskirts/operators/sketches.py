"""Single-pass approximate aggregates with bounded error, using Spark's mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.sql import double, quoted
from outskirts.operators.columnwise import aggregate_per_column

# The frequent items sketch's count error is at most this factor times (row count / items tracked).
_FREQUENT_ITEMS_ERROR = 3.5


def approx_quartiles(column: str, rank_error: float) -> dict[str, str]:
    """Return SQL aggregates ``q1``, ``median`` and ``q3``, each within ``rank_error`` of its true relative rank."""
    # Merging sketches loses some accuracy, so use four times the requested accuracy.
    sketch = f"percentile_approx(double({column}), array(0.25, 0.5, 0.75), {math.ceil(4 / rank_error)})"
    return {"q1": f"{sketch}[0]", "median": f"{sketch}[1]", "q3": f"{sketch}[2]"}


def approx_distinct(column: str) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values, typically within 1%."""
    # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
    hashed = f"if({quoted(column)} IS NULL, NULL, xxhash64({quoted(column)}))"
    return F.expr(f"hll_sketch_estimate(hll_sketch_agg({hashed}, 14))")


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find every value in at least ``share`` of a column's non-null rows. Values below half that are never returned.

    Returns ``column_name``, ``value`` as a string and ``approx_rows``, whose error is below ``share / 4`` of the
    non-null row count. Each task keeps one fixed-size sketch per column, and only the sketches are shuffled.
    """
    max_items_tracked = math.ceil(2 * _FREQUENT_ITEMS_ERROR / (share / 4))
    top_k = math.ceil(2 / share)

    def build_aggregates(column: str) -> dict[str, str]:
        sketch = f"approx_top_k(string({column}), {top_k}, {max_items_tracked}) FILTER (WHERE {column} IS NOT NULL)"
        return {"n": f"count({column})", "top": sketch}

    return (
        aggregate_per_column(df, columns, build_aggregates, label="column_name")
        .selectExpr("column_name", "n", "inline(top) AS (value, approx_rows)")
        .filter(f"approx_rows >= {double(0.75 * share)} * n")
        .drop("n")
    )
