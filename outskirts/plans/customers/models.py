"""Fit and persist models on historical customers, then apply them to new customers."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators.density.dbscan import MIN_SAMPLES, NOISE, RADIUS
from outskirts.operators.density.model import DensityModel
from outskirts.operators.ordering import ordered_split
from outskirts.operators.scaling import (
    apply_minmax_scaler,
    fit_minmax_scaler,
    scaled_column_names,
)
from outskirts.plans.customers.outliers import CUSTOMER_KEY, FEATURES, customer_features
from outskirts.scratch import new_scratch_path
from outskirts.sources.store import get_named_store


def fitted_scaler_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_share: float = 0.7,
) -> DataFrame:
    """Fit and persist a min-max scaler on the training split, then scale the test split and flag out-of-range rows."""
    train_df, test_df = _split_customers(spark, data_dir, train_share)
    store = get_named_store(spark, output_dir, "customer_scaler")
    store.publish(fit_minmax_scaler(train_df, FEATURES))
    return apply_minmax_scaler(test_df, FEATURES, store.read()).select(
        *CUSTOMER_KEY, *scaled_column_names(FEATURES), "out_of_range"
    )


def density_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_share: float = 0.7,
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Fit and persist a DBSCAN model on the training split, then predict cluster labels for the test split."""
    train_df, test_df = _split_customers(spark, data_dir, train_share)
    output_dir = output_dir or new_scratch_path(spark, "models")
    model = DensityModel.fit(train_df, FEATURES, CUSTOMER_KEY, radius, min_samples)
    get_named_store(spark, output_dir, "customer_clusters").publish(
        model.to_table(), partition_by=["part"]
    )
    return score_customers(spark, test_df, output_dir)


def score_customers(
    spark: SparkSession, customers_df: DataFrame, model_dir: str
) -> DataFrame:
    """Predict cluster labels with the model saved by ``density_model_scoring``, without refitting."""
    model = DensityModel.from_table(
        get_named_store(spark, model_dir, "customer_clusters").read()
    )
    return model.predict(customers_df).selectExpr(
        *CUSTOMER_KEY, "label", f"label = {NOISE} AS is_outlier"
    )


def _split_customers(
    spark: SparkSession, data_dir: str, train_share: float
) -> tuple[DataFrame, DataFrame]:
    split_df = ordered_split(
        customer_features(spark, data_dir), CUSTOMER_KEY, train_share
    )
    return split_df.filter("split_name = 'train'"), split_df.filter(
        "split_name = 'test'"
    )
