"""Outlier detection on home sales by property size and price estimate error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators.charts import scatter_bins
from outskirts.operators.density.dbscan import (
    MIN_SAMPLES,
    NOISE,
    RADIUS,
    dbscan,
    snap_to_grid,
)
from outskirts.operators.density.reports import (
    inlier_outlier_profile,
    scale_and_cluster,
)
from outskirts.operators.scaling import minmax_scale, scaled_column_names
from outskirts.operators.sigma import sigma_outliers
from outskirts.plans.properties.sales import live_property_features

FEATURES = ("bedrooms", "square_feet", "logerror")

# Records for the same parcel with different estimate errors are treated as separate sales.
_SALE_KEY = ["parcelid", "logerror"]


def property_density_outliers(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Assign each sale a DBSCAN cluster label; -1 marks an outlier."""
    sales_df = _load_sale_features(spark, data_dir, *features)
    return (
        scale_and_cluster(sales_df, features, _SALE_KEY, radius, min_samples)
        .rows()
        .drop("is_core")
    )


def property_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and core points per DBSCAN cluster, including noise."""
    return scale_and_cluster(
        _load_sale_features(spark, data_dir, *FEATURES), FEATURES, _SALE_KEY
    ).sizes()


def property_noise_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that DBSCAN labels as noise, with their county and tax columns."""
    sales_df = _load_sale_features(
        spark, data_dir, *FEATURES, "fips", "tax_value", "tax_rate"
    )
    return (
        scale_and_cluster(sales_df, FEATURES, _SALE_KEY)
        .rows()
        .filter(f"label = {NOISE}")
        .select(*sales_df.columns)
    )


def property_inlier_outlier_profile(
    spark: SparkSession, data_dir: str, all_clusters: bool = False
) -> DataFrame:
    """Compute summary statistics for all sales, the first DBSCAN cluster and the noise points."""
    return inlier_outlier_profile(
        property_density_outliers(spark, data_dir), FEATURES, all_clusters
    )


def property_scatter_bins(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute per-cluster 2D histograms of estimate error against bedrooms and against square footage."""
    labelled_df = property_density_outliers(spark, data_dir)
    return scatter_bins(
        labelled_df, ["bedrooms", "square_feet"], "logerror", "label", bins
    )


def county_density_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Scale and cluster sales per county to detect outliers within each local market."""
    sales_df = _load_sale_features(spark, data_dir, *FEATURES, "fips")
    clustering = scale_and_cluster(
        sales_df, FEATURES, _SALE_KEY, radius, min_samples, by=["fips"]
    )
    return clustering.rows().select(*_SALE_KEY, "fips", "label")


def approx_density_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
    error: float = 0.1,
) -> DataFrame:
    """Run DBSCAN on sales snapped to a grid to bound the point count; ``error`` is the allowed relative radius error."""
    scaled_columns = scaled_column_names(FEATURES)
    sales_df = snap_to_grid(
        minmax_scale(_load_sale_features(spark, data_dir, *FEATURES), FEATURES),
        scaled_columns,
        error * radius,
    )
    return (
        dbscan(
            sales_df, scaled_columns, ["parcelid"], radius, min_samples, collapse=True
        )
        .rows()
        .select(*_SALE_KEY, "label")
    )


def county_logerror_outliers(
    spark: SparkSession, data_dir: str, sigmas: float = 3
) -> DataFrame:
    """Return the sales whose estimate error is at least ``sigmas`` standard deviations from their county's mean."""
    outliers_df = sigma_outliers(
        _load_sale_features(spark, data_dir, "fips"),
        ["logerror"],
        sigmas,
        keep=_SALE_KEY,
        by=["fips"],
    )
    return outliers_df.select(*_SALE_KEY, "fips", "z")


def _load_sale_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the sale key and the requested columns, joined and cleaned once for reuse in later passes."""
    return live_property_features(
        spark, data_dir, list(dict.fromkeys([*_SALE_KEY, *columns]))
    )
