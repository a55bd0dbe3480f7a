"""Profile, drop and impute missing values in the property register."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.sql import finite_or_null, quoted
from outskirts.operators import missing
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import read_any_table, read_table


def county_name() -> Column:
    """Map ``fips`` to a county name. The register covers only three counties, so unmatched codes default to Ventura."""
    return F.expr(
        "CASE fips WHEN 6037 THEN 'Los_Angeles' WHEN 6059 THEN 'Orange' ELSE 'Ventura' END"
    )


def nulls_by_column(
    spark: SparkSession, data_dir: str, table: str = "parcels"
) -> DataFrame:
    """Report each column's missing-value count and fraction. ``table`` may be any Parquet or CSV file in ``data_dir``."""
    return missing.nulls_by_column(read_any_table(spark, data_dir, table))


def nulls_by_row(
    spark: SparkSession, data_dir: str, table: str = "parcels"
) -> DataFrame:
    """Count rows by their number of missing values. ``table`` may be any Parquet or CSV file in ``data_dir``."""
    return missing.nulls_by_row(read_any_table(spark, data_dir, table))


def prune_missing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column_share: float = 0.5,
    row_share: float = 0.7,
    table: str = "parcels",
    key: Sequence[str] = ("parcelid",),
) -> DataFrame:
    """Drop sparse columns and rows, persist the result, and report each remaining row's completeness by ``key``."""
    pruned_df = missing.prune_missing(
        read_any_table(spark, data_dir, table), column_share, row_share
    )
    store = get_named_store(spark, output_dir, f"pruned_{table.partition('.')[0]}")
    stored_df = store.read(store.publish(pruned_df))
    column_count = F.lit(len(stored_df.columns))
    non_missing_count = column_count - missing.count_missing_per_row(stored_df)
    return stored_df.select(
        *map(quoted, key),
        column_count.alias("kept_columns"),
        non_missing_count.alias("filled_columns"),
    )


def property_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lot sizes and quality grades with the column median, and missing unit counts with 1."""
    median_columns = ["lotsizesquarefeet", "buildingqualitytypeid"]
    parcels_df = read_table(spark, data_dir, "parcels").select(
        "parcelid", *median_columns, "unitcnt"
    )
    return missing.fill_numbers(parcels_df, median_columns, {"unitcnt": 1})


def county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parcel count and mean assessed value per county."""
    return (
        read_table(spark, data_dir, "parcels")
        .groupBy(county_name().alias("county"))
        .agg(
            F.expr("count(*) AS n_parcels"),
            F.expr("count_if(fips IS NULL OR isnan(fips)) AS n_without_fips"),
            F.expr(f"avg({finite_or_null('taxvaluedollarcnt')}) AS mean_tax_value"),
        )
    )
