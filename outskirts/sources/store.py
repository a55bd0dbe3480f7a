"""Versioned storage with atomic commits.

Each write goes to a new numbered directory and is committed by creating a marker in ``_published``. The
highest published number is the current version. A run that fails midway therefore leaves the previous version
readable, and nothing is ever deleted or overwritten. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from outskirts.functions.sql import quoted
from outskirts.scratch import new_scratch_path
from outskirts.sources import csv_files
from outskirts.sources.filesystem import Folder

# Label for a version that contains the full dataset and supersedes all earlier versions.
SNAPSHOT = "snapshot"

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{10})-(?P<label>[\w.-]+)-[0-9a-f]{8}", re.ASCII
)


@dataclass(frozen=True)
class Version:
    """Metadata for one write: its directory name, sequence number and writer-supplied label."""

    name: str
    number: int
    label: str


class Store:
    """A directory of published versions, stored as ``parquet`` or lossless ``csv``."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._markers = Folder(spark, f"{path}/_published")

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return _list_versions(self._markers)

    def current(self) -> Version:
        """Return the latest published version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return versions[-1]

    def location(self, version: Version) -> str:
        """Return the path of a version's data directory."""
        return f"{self.path}/{version.name}"

    def publish(
        self,
        df: DataFrame,
        label: str = SNAPSHOT,
        partition_by: Sequence[str] = (),
        after: Version | None = None,
    ) -> Version:
        """Write and commit ``df`` as a new version. Pass the previous version as ``after`` to skip a file listing."""
        version = self._write(df, label, partition_by, after)
        self._markers.write(version.name, df.schema.json())
        return version

    @contextmanager
    def on_trial(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` and yield the data read back from storage. Publish it only if the block does not raise."""
        version = self._write(df, SNAPSHOT, (), None)
        yield self._load([self.location(version)], df.schema)
        self._markers.write(version.name, df.schema.json())

    def read(
        self, *versions: Version, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given versions (default: the current one) using the schema recorded at write time.

        If ``folders`` is set, only those partition directories are listed and read, and the partition column is null.
        """
        versions = versions or (self.current(),)
        schema = StructType.fromJson(json.loads(self._markers.read(versions[-1].name)))
        paths = list(map(self.location, versions))
        if folders is not None:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in Folder(self.spark, path).names()
                if name in folders
            ]
        return self._load(paths, schema)

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the current version. If none exists, call ``build`` and publish its result first."""
        versions = self.versions()
        return self.read(versions[-1] if versions else self.publish(build()))

    def superseded_folders(self) -> list[str]:
        """List data directories older than the latest snapshot, committed or not, for a retention job to delete."""
        cutoff = max(
            (
                version.number
                for version in self.versions()
                if version.label == SNAPSHOT
            ),
            default=0,
        )
        return [
            self.location(v)
            for v in _list_versions(Folder(self.spark, self.path))
            if v.number < cutoff
        ]

    def _write(
        self,
        df: DataFrame,
        label: str,
        partition_by: Sequence[str],
        after: Version | None,
    ) -> Version:
        number = (
            max(
                (version.number for version in ([after] if after else self.versions())),
                default=0,
            )
            + 1
        )
        version = Version(
            f"{number:010d}-{label}-{uuid.uuid4().hex[:8]}", number, label
        )
        if not _VERSION_NAME_PATTERN.fullmatch(version.name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-' only: {label!r}"
            )
        options = csv_files.WRITE_OPTIONS if self.file_format == "csv" else {}
        df.write.save(
            self.location(version),
            self.file_format,
            partitionBy=list(partition_by),
            **options,
        )
        return version

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        options = csv_files.EXACT_READ_OPTIONS if self.file_format == "csv" else {}
        df = self.spark.read.load(paths, self.file_format, schema, **options)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )


def get_named_store(
    spark: SparkSession, base_dir: str | None, name: str, file_format: str = "parquet"
) -> Store:
    """Return the store at ``<base_dir>/<name>``, or a new one in the session's scratch directory if none is given."""
    return Store(
        spark,
        f"{base_dir}/{name}" if base_dir else new_scratch_path(spark, name),
        file_format,
    )


def versions_since_snapshot(versions: Sequence[Version]) -> list[Version]:
    """Return the latest snapshot and all later versions, or every version if there is no snapshot."""
    start = max(
        (index for index, version in enumerate(versions) if version.label == SNAPSHOT),
        default=0,
    )
    return list(versions[start:])


def _list_versions(folder: Folder) -> list[Version]:
    matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, folder.names()))
    return [
        Version(match[0], int(match["number"]), match["label"]) for match in matches
    ]
