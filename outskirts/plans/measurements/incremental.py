"""Incrementally update the statistics used by the sigma rules as measurement batches arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.operators.sigma import merge_moments, moments
from outskirts.plans.measurements.profile import MEASURES
from outskirts.sources.store import Store

_STATISTICS_SCHEMA = "measure string, n bigint, mean double, std double, min_value double, max_value double, delivery string"


def merge_measure_delivery(
    spark: SparkSession,
    measurements_df: DataFrame,
    batch_id: str,
    output_dir: str,
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Merge a batch into the stored running statistics and return them, without rereading earlier batches.

    A ``batch_id`` that has already been merged is skipped, so reruns are idempotent.
    """
    store = _get_statistics_store(spark, output_dir)
    label = f"after-{batch_id}"
    versions = store.versions()
    if label in {version.label for version in versions}:
        return store.read(versions[-1])
    stats_df = moments(measurements_df, columns)
    if versions:
        # There are only two rows per measure, so coalesce to one partition to avoid a shuffle.
        stats_df = merge_moments(
            stats_df.unionByName(store.read(versions[-1]).drop("delivery")).coalesce(1)
        )
    return store.read(
        store.publish(stats_df.withColumn("delivery", F.lit(batch_id)), label)
    )


def measure_statistics_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the snapshot of the running statistics taken after each batch."""
    store = _get_statistics_store(spark, output_dir)
    versions = store.versions()
    return (
        store.read(*versions)
        if versions
        else literal_rows(spark, [], _STATISTICS_SCHEMA)
    )


def _get_statistics_store(spark: SparkSession, output_dir: str) -> Store:
    return Store(spark, f"{output_dir}/measure_statistics")
