"""Incremental exact deduplication of documents against a persistent digest index.

The index is a Parquet table, bucketed and sorted by SHA-256. Each batch is reduced to its distinct digests, and a
sort-merge anti-join finds the new ones to append. Neither the index nor the document text is shuffled.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.sql import text
from outskirts.llm.documents import (
    filter_by_verdicts,
    checkpoint_with_row_id,
    text_digest,
)
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed, new_scratch_path
from outskirts.session import changed_settings
from outskirts.sources.filesystem import Folder

_LAYOUT_FILE = "_buckets"

# Force a bucketed scan. Without a downstream join, Spark would split a bucket's files across tasks, and each task
# would write its own output file.
_READ_BY_BUCKET = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": False}


class DigestIndex:
    """A persistent index that maps each text digest to the id of the document kept for it.

    Each batch (a ``delivery``) is a partition that only becomes visible once its commit marker exists, so an
    interrupted run adds nothing. The number of ``buckets`` is fixed when the index is created and caps join
    parallelism; it defaults to the session's shuffle partitions. If ``path`` is omitted, a new index is created in the
    shared scratch directory. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        root = Folder(spark, path or new_scratch_path(spark, "digests"))
        self.path = root.uri
        if _LAYOUT_FILE not in root.names():
            root.write(
                _LAYOUT_FILE,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.buckets = int(root.read(_LAYOUT_FILE))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index in {self.path} has {self.buckets} buckets, not {buckets}"
            )
        self._markers = Folder(spark, f"{self.path}/_published")
        self._merges = Folder(spark, f"{self.path}/_merged")

    def add(self, docs: DataFrame, delivery: str | None = None) -> DataFrame:
        """Deduplicate ``docs`` within the batch and against all earlier batches, and index the new digests.

        Returns one row per input row with ``doc_id``, ``keep_id`` (the document kept for that text), ``group_size``
        (the number of rows in this batch with that text), ``kept`` and ``text_sha256``. Full texts are compared without
        normalisation, and null is treated as empty. Earlier batches take precedence; within a batch the largest id is
        kept, with null ids ranked lowest. Exactly one of a set of identical rows is kept. An empty batch returns no
        rows.

        Reruns are idempotent: reusing the name of a committed ``delivery`` returns the same result and leaves the index
        unchanged. The rerun must supply the same documents.
        """
        delivery = delivery or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
            raise ValueError(
                f"A delivery's name may hold letters, digits, '_', '.' and '-' only: {delivery!r}"
            )
        hashed_docs = checkpoint_with_row_id(
            docs.select(
                F.col("doc_id").cast("bigint").alias("doc_id"),
                text_digest().alias("digest"),
            )
        )
        digest_groups = checkpointed(
            hashed_docs.groupBy("digest").agg(
                F.max(F.struct("doc_id", "serial")).alias("last"),
                F.count("*").alias("n_rows"),
            )
        )
        partitions = self._markers.names()
        with self._as_table(self._folders(partitions)) as table:
            partition = next(
                (name for name in partitions if name.rpartition("-")[0] == delivery),
                None,
            )
            if partition is None:
                partition = self._append(
                    table, self._unseen(table, digest_groups), delivery
                )
            elif not self._unseen(table, digest_groups).isEmpty():
                raise ValueError(
                    f"The delivery {delivery!r} was already added with other documents"
                )
            # Most texts are new and unique, so only the duplicates need to be joined back to the input rows.
            duplicate_groups = checkpointed(
                digest_groups.join(self._entries(table).hint("merge"), "digest")
                .filter((F.col("n_rows") > 1) | (F.col("origin") != partition))
                .selectExpr(
                    "digest",
                    "keep_id",
                    "n_rows",
                    f"if(origin = '{partition}', last.serial, -1) AS keep_serial",
                )
            )
        return join_lookup(
            hashed_docs, duplicate_groups, ["digest"], "left"
        ).selectExpr(
            "doc_id",
            "if(n_rows IS NULL, doc_id, keep_id) AS keep_id",
            "coalesce(n_rows, 1) AS group_size",
            "coalesce(serial = keep_serial, true) AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def compact(self) -> list[str]:
        """Compact all batches into one sorted file per bucket, and return the paths of the obsolete partitions.

        Every batch adds a file to each bucket, so an index that grows daily should be compacted periodically.
        Compaction does not change any result, even for a rerun batch, and an interrupted run has no effect. No files
        are deleted; cleanup is left to the storage owner.
        """
        partitions = self._markers.names()
        if len(active_partitions := self._folders(partitions)) > 1:
            compacted_partition = (
                f"merged{len(self._merges.names()):09d}_{uuid.uuid4().hex[:8]}"
            )
            with self._as_table(active_partitions) as table, changed_settings(
                self.spark, _READ_BY_BUCKET
            ):
                self._insert(table, self._entries(table), compacted_partition)
            self._merges.write(compacted_partition, "\n".join(partitions))
        obsolete_partitions = {*partitions, *self._merges.names()}.difference(
            self._folders(partitions)
        )
        return [f"{self.path}/part={name}" for name in sorted(obsolete_partitions)]

    def _folders(self, partitions: Sequence[str]) -> list[str]:
        """Return the active partitions: the latest compacted one, if any, and the batches it does not cover."""
        latest_compacted = self._merges.names()[-1:]
        covered = {
            partition
            for name in latest_compacted
            for partition in self._merges.read(name).split()
        }
        return [
            *latest_compacted,
            *(partition for partition in partitions if partition not in covered),
        ]

    def _entries(self, table: str) -> DataFrame:
        """Read the index entries with their source batch as ``origin``, which only compacted partitions store."""
        return self.spark.table(table).selectExpr(
            "digest", "keep_id", "coalesce(origin, part) AS origin"
        )

    def _unseen(self, table: str, digest_groups: DataFrame) -> DataFrame:
        return digest_groups.join(
            self.spark.table(table).hint("merge"), "digest", "anti"
        )

    def _append(self, table: str, digest_groups: DataFrame, delivery: str) -> str:
        partition = f"{delivery}-{uuid.uuid4().hex[:8]}"
        self._insert(
            table,
            digest_groups.selectExpr(
                "digest", "last.doc_id AS keep_id", "string(NULL) AS origin"
            ),
            partition,
        )
        self._markers.write(partition, "")
        return partition

    def _insert(self, table: str, entries: DataFrame, partition: str) -> None:
        entries.withColumn("part", F.lit(partition)).repartition(
            self.buckets, "digest"
        ).write.insertInto(table)

    @contextmanager
    def _as_table(self, partitions: Sequence[str]) -> Iterator[str]:
        """Temporarily register the partitions as a bucketed table, and yield its name.

        Spark only supports bucketing through its catalog. The table is external, so dropping it keeps the files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(f"""
            CREATE TABLE {table} (digest binary, keep_id bigint, origin string, part string) USING parquet
            PARTITIONED BY (part) CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {text(self.path)}""")
        try:
            if partitions:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD "
                    + " ".join(f"PARTITION (part = '{p}')" for p in partitions)
                )
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None, delivery: str | None = None
) -> DataFrame:
    """Return the rows of ``docs`` kept by :meth:`DigestIndex.add`, with all columns. Uses a new index by default."""
    return filter_by_verdicts(
        docs, (index or DigestIndex(docs.sparkSession)).add(docs, delivery)
    )
