"""Audit arbitrary tables for missing values and missingness patterns across columns."""

from collections.abc import Sequence
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.functions.sql import is_missing, quoted, text
from outskirts.operators.missing import count_missing_per_row
from outskirts.scratch import checkpoint_with_totals, new_scratch_path
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import read_any_table

AUDITED_TABLES = (
    "page_hits.parquet",
    "cohorts.parquet",
    "stand_days.parquet",
    "grocery_customers.parquet",
    "parcels.parquet",
    "parcel_transactions.parquet",
)


def missing_value_audit(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = AUDITED_TABLES,
    column_share: float = 0.5,
    row_share: float = 0.7,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each table's missingness patterns (columns missing together), and whether pruning keeps those rows.

    ``tables`` are Parquet or CSV paths, absolute or relative to ``data_dir``, and are named by their file stem.
    Each is audited independently, and its reports and pruned copy are written to ``<output_dir>/<name>``.
    """
    paths = {PurePosixPath(path).stem: path for path in tables}
    if not tables or len(paths) < len(tables):
        raise ValueError(
            f"Give at least one table, and no two of the same name: {list(tables)}"
        )
    output_dir = output_dir or new_scratch_path(spark, "audit")

    def run_audit(name: str) -> DataFrame:
        df = read_any_table(spark, data_dir, paths[name])
        patterns = audit_table(df, f"{output_dir}/{name}", column_share, row_share)
        return patterns.select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(run_audit, paths))


def audit_table(
    df: DataFrame, output_dir: str, column_share: float = 0.5, row_share: float = 0.7
) -> DataFrame:
    """Overwrite ``nulls_by_column``, ``nulls_by_row`` and ``pruned`` in ``output_dir``; return missingness patterns.

    Pruning keeps the columns populated in at least ``column_share`` of the rows, then the rows populated in at least
    ``row_share`` of those columns. Both thresholds are rounded half to even. If no columns remain, the pruned copy is
    empty. The table is scanned twice: once to count the patterns that all reports derive from, and once to copy it.
    """
    spark, columns = df.sparkSession, df.columns
    missing_flags = {name: f"gaps[{index}]" for index, name in enumerate(columns)}
    pattern = F.array(*(F.expr(is_missing(field)) for field in df.schema))
    pattern_counts, _, n_rows, *missing_counts = checkpoint_with_totals(
        df.groupBy(pattern.alias("gaps")).agg(F.count("*").alias("num_rows")),
        "num_rows",
        *(f"if({missing_flags[name]}, num_rows, 0)" for name in columns),
    )
    retained_columns = [
        name
        for name, n in zip(columns, missing_counts)
        if n_rows - n >= round(column_share * n_rows)
    ]
    max_missing = len(retained_columns) - round(row_share * len(retained_columns))
    missing_names_sql = ", ".join(
        f"if({missing_flags[name]}, {text(name)}, NULL)" for name in sorted(columns)
    )
    retained_flags_sql = ", ".join(
        ["false", *(missing_flags[name] for name in retained_columns)]
    )
    report = pattern_counts.selectExpr(
        f"concat_ws(',', {missing_names_sql}) AS missing_columns",
        "size(array_remove(gaps, false)) AS num_cols_missing",
        "num_rows",
        f"try_divide(num_rows, {n_rows}) AS share",
        f"size(array_remove(array({retained_flags_sql}), false)) <= {max_missing} AS is_kept",
    )

    nulls_by_column = literal_rows(
        spark,
        zip(columns, missing_counts),
        "column_name string, number_missing_rows bigint",
    )
    nulls_by_row = report.groupBy("num_cols_missing").agg(
        F.sum("num_rows").alias("num_rows")
    )
    projected = df.select(*map(quoted, retained_columns))
    outputs = {
        "nulls_by_column": nulls_by_column.coalesce(1).selectExpr(
            "*", f"try_divide(number_missing_rows, {n_rows}) AS percent_rows_missing"
        ),
        "nulls_by_row": nulls_by_row.selectExpr(
            "*", f"num_cols_missing / {len(columns)} AS pct_cols_missing"
        ),
        "pruned": (
            projected.filter(count_missing_per_row(projected) <= max_missing)
            if retained_columns
            else df.filter("false")
        ),
    }
    for name, output in outputs.items():
        get_named_store(spark, output_dir, name).publish(output)
    return report
