"""Data profiling and summary statistics for measurements."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from outskirts.operators.columnwise import unpivot_finite_values
from outskirts.operators.profile import describe_numbers
from outskirts.operators.sigma import compute_normality_stats
from outskirts.sources.csv_files import infer_kinds, read_csv_text
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import read_any_table, read_table

MEASURES = ("temperature", "rainfall", "flyers", "price", "cups_sold")


@dataclass(frozen=True)
class Measurements:
    """Source configuration: the measure ``columns`` of a ``table``, which may be any Parquet or CSV file in ``data_dir``.

    ``columns`` defaults to ``MEASURES`` for ``stand_days``, otherwise to all numeric non-key columns. ``key`` identifies
    rows in the output and defaults to ``row_id`` if present, otherwise to all non-measure columns.
    """

    table: str = "stand_days"
    columns: Sequence[str] = ()
    key: Sequence[str] = ()

    def read(
        self, spark: SparkSession, data_dir: str
    ) -> tuple[DataFrame, Sequence[str], Sequence[str]]:
        """Read the table and return the DataFrame, measure columns and key columns."""
        df = read_any_table(spark, data_dir, self.table)
        key_columns = self.key or [name for name in df.columns if name == "row_id"]
        numeric_columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        columns = self.columns or (
            MEASURES
            if self.table == "stand_days"
            else [name for name in numeric_columns if name not in key_columns]
        )
        if not columns:
            raise ValueError(f"{self.table} has no numeric column to examine")
        return (
            df,
            columns,
            key_columns or [name for name in df.columns if name not in columns],
        )


def csv_profile(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Report each column's inferred type and completeness for a CSV file or directory with a header row."""
    return infer_kinds(read_csv_text(spark, path, multiline))


def measurement_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the measurements as CSV and profile the export using schema inference."""
    store = get_named_store(spark, output_dir, "stand_days", "csv")
    version = store.publish(read_table(spark, data_dir, "stand_days"))
    return csv_profile(spark, store.location(version))


def describe_measurements(
    spark: SparkSession, data_dir: str, source: Measurements = Measurements()
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    df, columns, _ = source.read(spark, data_dir)
    return describe_numbers(df, columns)


def describe_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure, grouped by the raw, unnormalized weekday name."""
    return describe_numbers(
        read_table(spark, data_dir, "stand_days"), MEASURES, by=["day_name"]
    )


def measurements_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the measurements to long format, one row per finite value, for charting or analysis."""
    return unpivot_finite_values(
        read_table(spark, data_dir, "stand_days"), MEASURES, keep=["row_id"]
    )


def normality_screen(
    spark: SparkSession, data_dir: str, source: Measurements = Measurements()
) -> DataFrame:
    """Run the Jarque-Bera normality test at the 5% significance level to check which measures suit the sigma rules."""
    df, columns, _ = source.read(spark, data_dir)
    return compute_normality_stats(df, columns).select(
        "measure", "n", "skewness", "excess_kurtosis", "jarque_bera", "is_normal"
    )
