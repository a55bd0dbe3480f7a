"""Quarantine CSV rows that contain extreme outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from outskirts.frames import literal_rows, unique_column_name
from outskirts.functions.sql import double, finite_or_null, quoted, text
from outskirts.operators.fences import INNER, OUTER, bound_columns, side_of
from outskirts.operators.profile import describe_numbers
from outskirts.sources.csv_files import read_csv
from outskirts.sources.store import get_named_store

_SUMMARY_SCHEMA = """
    measure string, n bigint, mean double, std double, min_value double, q1 double, median double, q3 double,
    max_value double"""
_OUTLIER_TYPE = "struct<measure: string, k: double, value: double, side: string>"


def csv_outlier_quarantine(
    spark: SparkSession,
    path: str,
    key: str,
    output_dir: str,
    skip: Sequence[str] = (),
    mild: float = INNER,
    extreme: float = OUTER,
) -> DataFrame:
    """Check the numeric columns of a CSV file or directory against IQR fences and quarantine rows with extreme outliers.

    Returns each row's ``key``, the columns outside only the ``mild`` fences, the columns outside the ``extreme``
    fences, and its verdict. The ``key`` and ``skip`` columns are not checked, and missing or infinite values are
    never outliers. Each run overwrites three stores in ``output_dir``: ``statistics`` (summary statistics and fences
    per column), ``outliers`` (each value outside a fence) and ``rows`` (all rows, partitioned by verdict).
    """
    if not 0 <= mild < extreme:
        raise ValueError(
            f"The multipliers must satisfy 0 <= mild < extreme, not {mild} and {extreme}"
        )
    df = read_csv(spark, path)
    if missing_columns := sorted({key, *skip}.difference(df.columns)):
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    stats_store = get_named_store(spark, output_dir, "statistics")
    stats_store.publish(
        _compute_fence_statistics(
            df, sorted(numeric_columns - {key, *skip}), [mild, extreme]
        )
    )
    # Collect the fences (only two rows per column) and inline them as literals to avoid a join.
    fences = sorted(
        stats_store.read().filter("n > 0").collect(), key=lambda fence: fence.measure
    )
    inner_fences, outer_fences = (
        [fence for fence in fences if fence.k == k] for k in (mild, extreme)
    )
    is_extreme = {
        fence.measure: f"{_outlier_side_sql(fence)} IS NOT NULL"
        for fence in outer_fences
    }
    is_mild = {
        fence.measure: f"{_outlier_side_sql(fence)} IS NOT NULL AND NOT ({is_extreme[fence.measure]})"
        for fence in inner_fences
    }

    verdict_column = unique_column_name("verdict", df)
    rows_store = get_named_store(spark, output_dir, "rows")
    classified_df = df.withColumn(
        verdict_column,
        F.expr(f"if({_matching_names_sql(is_extreme)} = '', 'kept', 'quarantined')"),
    )
    stored_df = rows_store.read(
        rows_store.publish(classified_df, partition_by=[verdict_column])
    )
    flagged_df = stored_df.filter(
        f"{verdict_column} = 'quarantined' OR {_matching_names_sql(is_mild)} != ''"
    )
    get_named_store(spark, output_dir, "outliers").publish(
        _find_outlier_values(flagged_df, key, fences)
    )
    return stored_df.selectExpr(
        quoted(key),
        f"{_matching_names_sql(is_mild)} AS mild_columns",
        f"{_matching_names_sql(is_extreme)} AS extreme_columns",
        f"{verdict_column} AS verdict",
    )


def _compute_fence_statistics(
    df: DataFrame, columns: Sequence[str], multipliers: Sequence[float]
) -> DataFrame:
    summary_df = (
        describe_numbers(df, columns)
        if columns
        else literal_rows(df.sparkSession, [], _SUMMARY_SCHEMA)
    )
    explode_expr = f"explode(array({', '.join(map(double, multipliers))})) AS k"
    return summary_df.selectExpr("*", explode_expr).selectExpr("*", *bound_columns("k"))


def _outlier_side_sql(fence: Row) -> str:
    return side_of(
        finite_or_null(fence.measure),
        double(fence.lower_bound),
        double(fence.upper_bound),
    )


def _matching_names_sql(conditions: dict[str, str]) -> str:
    """Build a SQL expression that returns a comma-separated list of the names whose condition is true."""
    name_exprs = (
        f"if({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws({', '.join([text(','), *name_exprs])})"


def _find_outlier_values(df: DataFrame, key: str, fences: Sequence[Row]) -> DataFrame:
    struct_exprs = (
        f"({text(fence.measure)}, {double(fence.k)}, {finite_or_null(fence.measure)}, {_outlier_side_sql(fence)})"
        for fence in fences
    )
    inline_expr = (
        f"inline(cast(array({', '.join(struct_exprs)}) AS array<{_OUTLIER_TYPE}>))"
    )
    return df.selectExpr(f"{quoted(key)} AS key", inline_expr).filter(
        "side IS NOT NULL"
    )
