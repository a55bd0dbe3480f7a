"""List a store's current and superseded data directories. Deletion is left to the caller."""

from pyspark.sql import DataFrame, SparkSession

from outskirts.frames import literal_rows
from outskirts.sources.store import Store, versions_since_snapshot


def current_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the data directories of a store's latest snapshot and any subsequent deltas, for use by external tools."""
    store = Store(spark, store_dir)
    folders = [
        (store.location(version), version.label)
        for version in versions_since_snapshot(store.versions())
    ]
    return literal_rows(spark, folders, "folder string, label string")


def superseded_folders(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the data directories superseded by newer versions of a store (a directory containing ``_published``)."""
    return literal_rows(
        spark, zip(Store(spark, store_dir).superseded_folders()), "folder string"
    )
