"""Read and write indexed WARC web archives.

Writing produces an index row per record, with its file, offset, length, URL and digest. Readers select rows of that
small table with ordinary filters and joins. Only those records are fetched, with nearby ones coalesced into one read.

Tasks open archives through ``pyarrow.fs``, which supports shared disks, S3, GCS and, with libhdfs, HDFS.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from outskirts.frames import literal_rows, get_max_partitions
from outskirts.llm import warc_records
from outskirts.llm.documents import prepare_for_arrow_udf, sanitize_text
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed
from outskirts.sources.filesystem import Folder
from outskirts.sources.store import Store

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "sha256": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema([*list(_INDEX_SCHEMA)[:6], pa.field("payload", pa.binary())])
_BATCH_ROWS = 256


@dataclass(frozen=True)
class WriteOptions:
    """Options for writing archives.

    Files roll over at ``file_bytes``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated.
    """

    file_bytes: int = 2**30
    min_revisit_bytes: int = 0
    compression_level: int = 4


class Archive:
    """A folder of ``.warc.gz`` files and their index.

    Every task attempt writes its own files, and the index lists only those of committed attempts. The index is
    published last, so a lost executor or an interrupted run leaves at most orphaned files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = Folder(spark, path).uri
        self._indexes = Store(spark, f"{self.path}/index")

    def write(
        self,
        pages: DataFrame,
        layout: WriteOptions = WriteOptions(),
        fetched_at: datetime | None = None,
    ) -> DataFrame:
        """Append a record for every row (``page_id``, ``url``, ``html``), and return the new index rows.

        The payload is the UTF-8 HTML, with null treated as empty. Among pages with identical payloads, the one with
        the largest id is a ``response`` and the others are ``revisit`` records that refer to it. Null ids sort lowest,
        and rows that tie for the largest id are all responses. A missing URL is written as ``about:blank``. Other
        columns are ignored, and empty input writes no files.
        """
        date = (
            (fetched_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_files = partial(_write_files, self.path, layout, date)
        index_schema = from_arrow_schema(_INDEX_SCHEMA)
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        rows = pages.select(
            F.col("page_id").cast("bigint").alias("page_id"),
            F.when(F.col("url").isNotNull(), sanitize_text("url")).alias("url"),
            payload.alias("payload"),
            F.length(payload).cast("bigint").alias("payload_bytes"),
            F.unhex(F.sha2(payload, 256)).alias("sha256"),
        )
        dedup_candidates = checkpointed(
            rows.drop("payload").where(
                F.col("payload_bytes") >= layout.min_revisit_bytes
            )
        )
        duplicate_hashes = checkpointed(
            dedup_candidates.groupBy("sha256")
            .agg(F.max("page_id").alias("last_id"), F.count("*").alias("n_pages"))
            .where("n_pages > 1 AND last_id IS NOT NULL")
            .drop("n_pages")
        )
        deduplicated = join_lookup(rows, duplicate_hashes, ["sha256"], "left").where(
            "last_id IS NULL OR page_id = last_id"
        )
        responses = checkpointed(
            prepare_for_arrow_udf(deduplicated).mapInArrow(write_files, index_schema)
        )

        original = F.min(
            F.struct("record_id", "page_id", "url", "payload_digest")
        ).alias("original")
        originals = (
            join_lookup(responses, duplicate_hashes, ["sha256"], "semi")
            .groupBy("sha256")
            .agg(original)
        )
        revisits = join_lookup(dedup_candidates, originals, ["sha256"]).where(
            "NOT page_id <=> original.page_id"
        )
        index = responses.union(revisits.mapInArrow(write_files, index_schema))
        return self._indexes.read(self._indexes.publish(index, "records"))

    def adopt(self, files: Sequence[str]) -> DataFrame:
        """Index ``.warc.gz`` files written to the folder by another tool, and return the new index rows.

        ``files`` are paths relative to the folder. Each is streamed once, record by record, by a single task.
        """
        paths = literal_rows(
            self._indexes.spark, zip(files), "file string"
        ).repartition(max(len(files), 1))
        index = paths.mapInArrow(
            partial(_index_files, self.path), from_arrow_schema(_INDEX_SCHEMA)
        )
        return self._indexes.read(self._indexes.publish(index, "adopted"))

    def index(self) -> DataFrame:
        """Return a row per record: its page, URL, type, id and digests, and its ``file``, ``offset`` and ``length``."""
        return self._indexes.read(*self._indexes.versions())

    def read(
        self, selection: DataFrame, max_gap: int = 2**16, block_bytes: int = 2**22
    ) -> DataFrame:
        """Read the record of each distinct selected index row, using the byte ranges from :func:`coalesce_ranges`.

        Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to`` (a record id), ``payload_digest``
        and ``payload`` (null for a revisit), all parsed from the files. A corrupt record raises an error that reports
        its file and offset.
        """
        ranges = coalesce_ranges(selection, max_gap, block_bytes)
        return ranges.mapInArrow(
            partial(_read_ranges, self.path), from_arrow_schema(_RECORD_SCHEMA)
        )

    def pages(self, selection: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the selected index rows, resolving revisits to their payloads."""
        requested = selection.selectExpr(
            "page_id", "url", "coalesce(refers_to, record_id) AS record_id"
        )
        responses = self.read(
            join_lookup(
                self.index(),
                requested.select("record_id").distinct(),
                ["record_id"],
                "semi",
            )
        )
        return requested.join(
            responses.selectExpr("record_id", "string(payload) AS html"), "record_id"
        ).drop("record_id")


def coalesce_ranges(selection: DataFrame, max_gap: int, block_bytes: int) -> DataFrame:
    """Merge the selected index rows into byte ranges: ``file``, ``start``, ``end`` and the ``records`` they cover.

    Records are sorted by offset and merged into the previous range if the gap is at most ``max_gap`` bytes. Files are
    split into blocks of ``block_bytes``, which bounds the size of a read and spreads a large file over many tasks.
    """
    block_window = Window.partitionBy("file", "block").orderBy("offset")
    gap = F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(block_window)
    return (
        selection.selectExpr(
            "file", "offset", "length", f"offset DIV {block_bytes} AS block"
        )
        .dropna()
        # Repartition explicitly, or Spark would size tasks by the small index rows instead of the records they point to.
        .repartition(get_max_partitions(selection), "file", "block")
        .distinct()
        .withColumn("range", F.count_if(gap > max_gap).over(block_window))
        .groupBy("file", "block", "range")
        .agg(
            F.min("offset").alias("start"),
            F.max(F.col("offset") + F.col("length")).alias("end"),
            F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("records"),
        )
        .select("file", "start", "end", "records")
        .sortWithinPartitions("file", "start")
    )


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


class _RollingWriter:
    """Appends records to new files, rolling over by size. A file has the suffix ``.open`` until it is complete."""

    def __init__(self, folder: str, layout: WriteOptions, date: str):
        self._files, self._root = _file_system(folder)
        self._layout, self._date = layout, date
        self._stream, self._name = None, ""

    def append(self, fields: dict, block: bytes) -> dict:
        """Write a record, and return its file, offset and length."""
        if self._stream is None or self._stream.tell() >= self._layout.file_bytes:
            self.close()
            self._open()
        return self._write(fields, block)

    def close(self) -> None:
        """Close the current file and remove its ``.open`` suffix."""
        if self._stream is not None:
            self._stream.close()
            self._files.move(
                f"{self._root}/{self._name}.open", f"{self._root}/{self._name}"
            )
            self._stream = None

    def _open(self) -> None:
        self._name = f"records/{uuid.uuid4().hex}.warc.gz"
        self._files.create_dir(f"{self._root}/records")
        self._stream = self._files.open_output_stream(
            f"{self._root}/{self._name}.open", None, buffer_size=2**20
        )
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": warc_records.new_record_id(),
            "WARC-Filename": posixpath.basename(self._name),
            "Content-Type": "application/warc-fields",
        }
        self._write(
            warcinfo_fields, b"software: outskirts\r\nformat: WARC File Format 1.1\r\n"
        )

    def _write(self, fields: dict, block: bytes) -> dict:
        member = warc_records.encode(
            fields | {"WARC-Date": self._date}, block, self._layout.compression_level
        )
        offset = self._stream.tell()
        self._stream.write(member)
        return {"file": self._name, "offset": offset, "length": len(member)}


def _write_files(
    folder: str, layout: WriteOptions, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    writer = _RollingWriter(folder, layout, date)
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            pages = batch[start : start + _BATCH_ROWS].to_pylist()
            yield pa.RecordBatch.from_pylist(
                [_write_page(writer, page, date) for page in pages], _INDEX_SCHEMA
            )
    writer.close()


def _write_page(writer: _RollingWriter, page: dict, date: str) -> dict:
    """Write a revisit record if the page has an ``original``, otherwise a response, and return its index row."""
    original = page.get("original")
    entry = {
        "record_type": "revisit" if original else "response",
        "record_id": warc_records.new_record_id(),
        "refers_to": original and original["record_id"],
        "payload_digest": (
            original["payload_digest"]
            if original
            else warc_records.sha1_base32(page["payload"])
        ),
    }
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Target-URI": warc_records.target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{entry['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": warc_records.SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": warc_records.target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    block = warc_records.http_head(page["payload_bytes"]) + page.get("payload", b"")
    return page | entry | writer.append(fields, block)


def _index_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for name in batch["file"].to_pylist()
        for entry in _entries(folder, name)
    )
    while chunk := list(islice(entries, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, _INDEX_SCHEMA)


def _entries(folder: str, name: str) -> Iterator[dict]:
    filesystem, root = _file_system(folder)
    with filesystem.open_input_stream(
        f"{root}/{name}", None, buffer_size=2**22
    ) as file:
        try:
            for offset, length, record in warc_records.scan(file):
                entry = _record_to_row(record) | {
                    "file": name,
                    "offset": offset,
                    "length": length,
                }
                if (payload := entry.pop("payload")) is not None:
                    entry |= {
                        "payload_bytes": len(payload),
                        "sha256": hashlib.sha256(payload).digest(),
                    }
                yield entry
        except ValueError as error:
            raise ValueError(f"Damaged file {name}: {error}") from error


def _read_ranges(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _file_system(folder)
    for batch in batches:
        for name, start, end, locations in zip(*batch.columns):
            name, start = name.as_py(), start.as_py()
            with filesystem.open_input_file(f"{root}/{name}") as file:
                data = file.read_at(end.as_py() - start, start)
            rows = []
            for location in locations.as_py():
                record_start = location["offset"] - start
                try:
                    rows.append(
                        _record_to_row(
                            warc_records.decode(
                                data[record_start : record_start + location["length"]]
                            )
                        )
                    )
                except ValueError as error:
                    raise ValueError(
                        f"Damaged record at offset {location['offset']} of {name}: {error}"
                    ) from error
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: warc_records.Record) -> dict:
    fields = record.fields
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload": record.payload,
    }
