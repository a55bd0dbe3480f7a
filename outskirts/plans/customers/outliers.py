"""Outlier detection on customer spending."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.sql import TOLERANCE, double
from outskirts.operators.charts import scatter_bins
from outskirts.operators.columnwise import filter_finite_rows
from outskirts.operators.density.dbscan import MIN_SAMPLES, NOISE, RADIUS
from outskirts.operators.density.neighbours import with_neighbour_distance
from outskirts.operators.density.reports import (
    inlier_outlier_profile,
    scale_and_cluster,
    sweep_parameters,
)
from outskirts.operators.fences import iqr_outliers
from outskirts.operators.isolation import flag_top_fraction, with_isolation_score
from outskirts.operators.scaling import minmax_scale, scaled_column_names
from outskirts.operators.sigma import sigma_outliers
from outskirts.sources.tables import read_table

FEATURES = ("frozen", "region", "delicassen")
SPEND_COLUMNS = ("fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen")
CUSTOMER_KEY = ["customer_id"]


def customer_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Load the customer key and features, dropping rows with a null or non-finite feature."""
    return filter_finite_rows(
        read_table(spark, data_dir, "grocery_customers").select(
            *CUSTOMER_KEY, *features
        ),
        features,
    )


def customer_density_outliers(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Assign each customer a DBSCAN cluster label; -1 marks an outlier."""
    customers_df = customer_features(spark, data_dir, features)
    return (
        scale_and_cluster(customers_df, features, CUSTOMER_KEY, radius, min_samples)
        .rows()
        .drop("is_core")
    )


def customer_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and core points per DBSCAN cluster, including noise."""
    return scale_and_cluster(
        customer_features(spark, data_dir), FEATURES, CUSTOMER_KEY
    ).sizes()


def customer_inlier_outlier_profile(
    spark: SparkSession, data_dir: str, all_clusters: bool = False
) -> DataFrame:
    """Compute summary statistics for all customers, the first DBSCAN cluster and the noise points."""
    return inlier_outlier_profile(
        customer_density_outliers(spark, data_dir), FEATURES, all_clusters
    )


def cluster_scatter_bins(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute per-cluster 2D histograms of frozen spend against delicatessen spend and against region."""
    labelled_df = customer_density_outliers(spark, data_dir)
    return scatter_bins(labelled_df, ["delicassen", "region"], "frozen", "label", bins)


def density_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[float] = (0.05, 0.1, 0.2),
    min_samples: Sequence[int] = (5, 20),
) -> DataFrame:
    """Summarize the DBSCAN clusters and noise for each combination of ``radii`` and ``min_samples``."""
    return sweep_parameters(
        customer_features(spark, data_dir), FEATURES, radii, min_samples
    )


def customer_neighbour_distance(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Compute each customer's core distance: the smallest radius at which it would be a core point."""
    scaled_df = minmax_scale(customer_features(spark, data_dir), FEATURES)
    return with_neighbour_distance(
        scaled_df, scaled_column_names(FEATURES), min_samples
    ).selectExpr(
        *CUSTOMER_KEY,
        "neighbour_distance",
        f"(neighbour_distance <= {double(radius + TOLERANCE)}) IS TRUE AS is_core",
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers flagged by the IQR, three-sigma or DBSCAN detector, with per-detector flags and a vote count."""
    customers_df = customer_features(spark, data_dir)
    spend_columns = ["frozen", "delicassen"]
    outliers_by_detector = {
        "by_iqr": iqr_outliers(customers_df, spend_columns, keep=CUSTOMER_KEY),
        "by_sigma": sigma_outliers(customers_df, spend_columns, 3, keep=CUSTOMER_KEY),
        "by_density": customer_density_outliers(spark, data_dir).filter(
            f"label = {NOISE}"
        ),
    }
    flag_dfs = (
        df.selectExpr(*CUSTOMER_KEY, f"'{name}' AS detector")
        for name, df in outliers_by_detector.items()
    )
    return (
        reduce(DataFrame.union, flag_dfs)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *(
                F.expr(f"any(detector = '{name}') AS {name}")
                for name in outliers_by_detector
            )
        )
        .withColumn(
            "votes", F.expr(" + ".join(f"int({name})" for name in outliers_by_detector))
        )
    )


def isolation_scores(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = SPEND_COLUMNS,
    share: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Score customer spending with an isolation forest and flag the highest-scoring fraction, given by ``share``."""
    scored_df = with_isolation_score(
        customer_features(spark, data_dir, features), features, seed=seed
    )
    return flag_top_fraction(scored_df.select(*CUSTOMER_KEY, "score"), "score", share)
