"""Count, drop and impute missing values. Null and NaN are missing; zero and empty strings are not."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.sql import is_missing, quoted
from outskirts.operators.columnwise import nullify_non_finite, aggregate_per_column
from outskirts.operators.quantiles import exact_quantiles
from outskirts.scratch import checkpoint_with_totals


def count_missing_per_row(df: DataFrame) -> Column:
    """Return a Column that counts the missing values in each row of ``df``."""
    # Sum as a balanced tree, since a chain over thousands of columns is too deep for the analyzer.
    terms = [f"int({is_missing(field)})" for field in df.schema] or ["0"]
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 16])})"
            for start in range(0, len(terms), 16)
        ]
    return F.expr(terms[0])


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Return the count and fraction (0 to 1) of missing values in each column."""
    missing_counts = {
        quoted(field.name): f"count_if({is_missing(field)})" for field in df.schema
    }

    def build_aggregates(column: str) -> dict[str, str]:
        return {
            "number_missing_rows": missing_counts[column],
            "percent_rows_missing": f"try_divide({missing_counts[column]}, count(*))",
        }

    return aggregate_per_column(df, df.columns, build_aggregates, label="column_name")


def nulls_by_row(df: DataFrame) -> DataFrame:
    """Count rows by their number of missing columns, also reporting that number as a fraction of all columns."""
    return (
        df.groupBy(count_missing_per_row(df).alias("num_cols_missing"))
        .agg(F.count("*").alias("num_rows"))
        .withColumn("pct_cols_missing", F.col("num_cols_missing") / len(df.columns))
    )


def drop_sparse_columns(df: DataFrame, min_fraction: float = 0.5) -> DataFrame:
    """Keep columns populated in at least ``min_fraction`` of the rows, rounded half to even. Eagerly scans ``df``."""
    count_exprs = (f"count_if(NOT {is_missing(field)})" for field in df.schema)
    n_rows, *n_populated = df.selectExpr("count(*)", *count_exprs).first()
    min_count = round(min_fraction * n_rows)
    return df.selectExpr(
        *(
            quoted(name)
            for name, count in zip(df.columns, n_populated)
            if count >= min_count
        )
    )


def drop_sparse_rows(df: DataFrame, min_fraction: float = 0.7) -> DataFrame:
    """Keep rows populated in at least ``min_fraction`` of the columns, rounded half to even."""
    return df.dropna(thresh=round(min_fraction * len(df.columns)))


def prune_missing(
    df: DataFrame, column_share: float = 0.5, row_share: float = 0.7
) -> DataFrame:
    """Drop sparse columns, then drop rows that are sparse in the remaining columns."""
    return drop_sparse_rows(drop_sparse_columns(df, column_share), row_share)


@dataclass(frozen=True)
class MissingBitmask:
    """Tracks missing values for up to 63 ``columns`` in a single bitmask column, ``_gaps``.

    This avoids carrying columns through joins and checkpoints when they are only needed for missing-value checks.
    """

    columns: Sequence[str]

    def folded(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Create or update ``_gaps`` from the tracked columns in ``df``, and drop other columns not in ``keep``."""
        fields = (field for field in df.schema if field.name in self.columns)
        bits = [
            f"if({is_missing(field)}, {self._mask([field.name])}, 0L)"
            for field in fields
        ]
        bitmask = " | ".join([*bits, "_gaps" if "_gaps" in df.columns else "0L"])
        return df.selectExpr(
            *(quoted(name) for name in df.columns if name in keep),
            f"{bitmask} AS _gaps",
        )

    def pruned(
        self, df: DataFrame, column_share: float = 0.5, row_share: float = 0.7
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows and column names :func:`prune_missing` would keep. Checkpoints and counts in one pass."""
        df, n_rows, *n_missing = checkpoint_with_totals(
            df, *(self.count([name]) for name in self.columns)
        )
        retained_cols = [
            name
            for name, n in zip(self.columns, n_missing)
            if n_rows - n >= round(column_share * n_rows)
        ]
        return (
            df.filter(
                f"{self.count(retained_cols)} <= {len(retained_cols) - round(row_share * len(retained_cols))}"
            ),
            retained_cols,
        )

    def count(self, names: Iterable[str]) -> str:
        """Return SQL that counts a row's missing values in the given columns."""
        return f"bit_count(_gaps & {self._mask(names)})"

    def _mask(self, names: Iterable[str]) -> str:
        return f"{sum(1 << self.columns.index(name) for name in names)}L"


def fill_numbers(
    df: DataFrame,
    median_columns: Sequence[str] = (),
    constants: Mapping[str, float] | None = None,
) -> DataFrame:
    """Impute non-finite values with the column's exact median or a constant, counting them per row as ``n_filled``.

    A column with no values has no median and remains null.
    """
    fill_values = dict(constants or {})
    df = nullify_non_finite(df, [*median_columns, *fill_values])
    if median_columns:
        fill_values.update(
            exact_quantiles(df, median_columns, {"median": 0.5})
            .select("measure", "median")
            .collect()
        )
    n_filled = " + ".join(
        ["0", *(f"int({quoted(name)} IS NULL)" for name in fill_values)]
    )
    imputed_columns = {
        name: F.coalesce(quoted(name), F.lit(float(value)))
        for name, value in fill_values.items()
    }
    return df.withColumn("n_filled", F.expr(n_filled)).withColumns(imputed_columns)
