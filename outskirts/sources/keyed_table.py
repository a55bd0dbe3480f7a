"""Upserts into a Parquet table, with cost proportional to the size of the changes rather than the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.frames import literal_rows
from outskirts.sources.filesystem import Folder
from outskirts.sources.store import SNAPSHOT, Store, Version, versions_since_snapshot

TOMBSTONE_COLUMN = "_removed"

_LAYOUT_FILE = "_buckets"


class KeyedTable:
    """A merge-on-read table in which newer rows replace all older rows with the same key.

    Each merge publishes only its changes. Reads apply them to the latest snapshot, and they are compacted into
    a new snapshot after ``snapshot_every`` merges. Key comparison is null-safe.

    A table created with ``buckets`` is hash-partitioned on the first key column, so :meth:`read_matching` scans
    only the relevant buckets. The bucket count is fixed at creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        snapshot_every: int = 32,
        buckets: int | None = None,
    ):
        self.store = Store(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.snapshot_every = snapshot_every
        # Assumes a single writer, so versions are listed once and tracked in memory across merges.
        self._live = versions_since_snapshot(self.store.versions())
        root = Folder(spark, path)
        if buckets and not self._live and not root.has(_LAYOUT_FILE):
            root.write(_LAYOUT_FILE, str(buckets))
        self.buckets = int(root.read(_LAYOUT_FILE)) if root.has(_LAYOUT_FILE) else None

    def merge(self, changes: DataFrame, batch_id: str = "unnamed") -> Version:
        """Upsert rows. A row whose optional ``TOMBSTONE_COLUMN`` is true only deletes existing rows with its key."""
        if len(self._live) > self.snapshot_every:
            self._live = [self._publish(self._combine(self._live), SNAPSHOT)]
        self._live.append(self._publish(changes, f"delivery-{batch_id}"))
        return self._live[-1]

    def deliveries(self) -> list[str]:
        """Return the batch IDs of committed merges, oldest first."""
        labels = (version.label for version in self.store.versions())
        return [
            label.removeprefix("delivery-") for label in labels if label != SNAPSHOT
        ]

    def has_merged(self, batch_id: str) -> bool:
        """Return whether a merge with this batch ID has been committed."""
        return batch_id in self.deliveries()

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._combine(versions_since_snapshot(self.store.versions()))

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df`` on the first key column. Writer only, as it uses the cached version list."""
        bucket_ids = self.buckets and [
            bucket_id
            for (bucket_id,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        return self._combine(self._live, bucket_ids).join(
            keys_df, self.key[0], "left_semi"
        )

    def read_previous(self) -> DataFrame:
        """Read the table as it was before the latest merge."""
        versions = self.store.versions()
        latest_merge = max(
            (version.number for version in versions if version.label != SNAPSHOT),
            default=0,
        )
        return self._combine(
            versions_since_snapshot(
                [version for version in versions if version.number < latest_merge]
            )
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(F.col(self.key[0]).cast(self.schema[self.key[0]].dataType)),
            F.lit(self.buckets),
        )

    def _publish(self, changes: DataFrame, label: str) -> Version:
        last_version = self._live[-1] if self._live else None
        tombstone = (
            TOMBSTONE_COLUMN
            if TOMBSTONE_COLUMN in changes.columns
            else F.expr(f"false AS {TOMBSTONE_COLUMN}")
        )
        df = changes.select(
            *self.schema.names,
            tombstone,
            F.expr(f"{last_version.number if last_version else 0}L AS _sequence"),
        )
        if not self.buckets:
            return self.store.publish(df, label, after=last_version)
        df = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        return self.store.publish(df, label, ["bucket"], last_version)

    def _combine(
        self, versions: Sequence[Version], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        if not versions:
            return literal_rows(self.store.spark, [], self.schema)
        partition_dirs = self.buckets and {
            f"bucket={n}" for n in (range(self.buckets) if buckets is None else buckets)
        }
        df = self.store.read(versions[0], folders=partition_dirs)
        if len(versions) > 1:
            changes = self.store.read(*versions[1:], folders=partition_dirs)
            recency_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_sequence"))
            )
            latest_changes = (
                changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
            )
            join_condition = [df[name].eqNullSafe(changes[name]) for name in self.key]
            df = df.join(changes, join_condition, "left_anti").unionByName(
                latest_changes
            )
        return df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").select(*self.schema.names)
