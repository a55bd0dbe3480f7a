"""Data profiling: schema summaries and descriptive statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.functions.sql import quoted, text
from outskirts.operators.columnwise import nullify_non_finite, aggregate_per_column
from outskirts.operators.frequency import value_counts
from outskirts.operators.quantiles import exact_quantiles, sortable
from outskirts.scratch import checkpointed


def get_first_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by a unique key, with their ``position``. Each task emits only its top ``n``."""
    entry = F.struct(F.struct(*order_by).alias("key"), F.struct("*").alias("row"))
    top_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_df.selectExpr("posexplode(entries.row)").selectExpr(
        "pos + 1 AS position", "col.*"
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and null counts, along with the total row and column counts."""
    fields = {
        quoted(field.name): (index, field)
        for index, field in enumerate(df.schema, start=1)
    }

    def build_aggregates(column: str) -> dict[str, str]:
        position, field = fields[column]
        return {
            "position": str(position),
            "data_type": text(field.dataType.simpleString()),
            "n_non_null": f"count({column})",
            "n_null": f"count(*) - count({column})",
            "total_rows": "count(*)",
            "total_columns": str(len(fields)),
        }

    return aggregate_per_column(df, df.columns, build_aggregates, label="column_name")


def describe_numbers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group and ``measure``.

    Non-finite values are ignored. ``df`` is scanned twice, or more if a group has very high cardinality.
    """

    def build_aggregates(column: str) -> dict[str, str]:
        is_constant = f"count({column}) > 1 AND min({column}) = max({column})"
        return {
            "n": f"count({column})",
            "mean": f"avg({column})",
            "std": f"if({is_constant}, 0, stddev_samp({column}))",
            "min_value": f"min({column})",
            "max_value": f"max({column})",
            "sortable": sortable(df, column),
        }

    stats_df = checkpointed(
        aggregate_per_column(
            nullify_non_finite(df, columns), columns, build_aggregates, by
        )
    )
    summary_df = stats_df.join(
        exact_quantiles(df, columns, by=by, extents=stats_df), [*by, "measure"], "left"
    )
    return summary_df.select(
        *by,
        "measure",
        "n",
        "mean",
        "std",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def describe_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode, breaking ties by the smallest value."""
    summary_df = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.expr("sum(n_rows) AS n"),
            F.expr("count(*) AS n_distinct"),
            F.expr("min(struct(-n_rows, value)).value AS top_value"),
            F.expr("max(n_rows) AS top_count"),
        )
    )
    names_df = literal_rows(df.sparkSession, zip(columns), "column_name string")
    return names_df.join(summary_df, "column_name", "left").fillna(
        0, ["n", "n_distinct"]
    )
