import gzip
import io
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from outskirts.definitions import load_sql_definition
from outskirts.llm import jobs, warc_records
from outskirts.llm.warc import Archive, WriteOptions, coalesce_ranges
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_matches_sql, assert_rows_equal, dirty_data_dir, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_job_matches_sql_definition(spark):
    folder = dirty_data_dir()
    assert_matches_sql(
        jobs.archived_pages(spark, folder),
        load_sql_definition("archived_pages"),
        folder,
    )


def test_edge_case_pages_round_trip(spark, table, tmp_path, either_method):
    # Inject a fake header into a URL and a fake record into a page to try to break the WARC format.
    expected = [
        (
            1,
            "http://a.example/\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
            "response",
        ),
        (2, None, None, "revisit"),
        (3, "", "", "response"),
        (4, "http://ä.example/a b", "é\0" + random_text(0, 300_000), "response"),
        (5, "http://a.example/5", "same", "revisit"),
        (None, "http://a.example/", "same", "revisit"),
        *[(6, "http://a.example/6", "same", "response")] * 2,
        (None, "http://a.example/", "nameless", "response"),
    ]
    archive = Archive(spark, str(tmp_path / "an archive"))
    index = archive.write(
        with_clashing_columns(table([row[:3] for row in expected], PAGES_SCHEMA))
    )
    assert_rows_equal(
        archive.read(index).select("page_id", "record_type"),
        [(row[0], row[3]) for row in expected],
    )
    assert_rows_equal(
        archive.pages(index),
        [(page_id, url, html or "") for page_id, url, html, _ in expected],
    )


def test_files_are_standard_warc_and_each_index_row_points_to_one_gzip_member(
    spark, table, tmp_path
):
    pages = [
        (n, f"http://a.example/{n}", random_text(n % 20, 5 + 40 * (n % 20)))
        for n in range(40)
    ]
    archive = Archive(spark, str(tmp_path))
    options = WriteOptions(file_bytes=4000, min_revisit_bytes=100)
    index = archive.write(
        table(pages, PAGES_SCHEMA).coalesce(1),
        options,
        datetime(2024, 5, 6, tzinfo=UTC),
    ).collect()
    assert sorted(row.page_id for row in index if row.record_type == "revisit") == list(
        range(1, 20)
    )
    assert len({row.record_id for row in index}) == 40
    files = {row.file: (tmp_path / row.file).read_bytes() for row in index}
    assert len(files) > 4 and len(files) == len(list((tmp_path / "records").iterdir()))
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )
    for row in index:
        record = gzip.decompress(
            files[row.file][row.offset : row.offset + row.length]
        ).decode()
        assert (
            f"WARC-Target-URI: {row.url}\r\n" in record
            and "WARC-Date: 2024-05-06T00:00:00Z\r\n" in record
        )
        assert record.endswith(
            f"\r\n\r\n{pages[row.page_id][2] if row.record_type == 'response' else ''}\r\n\r\n"
        )


def test_coalesces_nearby_byte_ranges_within_a_block(table):
    locations = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 10, 10),
        ("a", 25, 10),
        ("a", 41, 59),
        ("a", 100, 5),
        ("b", 20, 5),
    ]
    ranges = coalesce_ranges(
        table(locations[::-1], "file string, offset bigint, length bigint"), 5, 100
    )
    expected = [
        ("a", 0, 35, 3),
        ("a", 41, 100, 1),
        ("a", 100, 105, 1),
        ("b", 20, 25, 1),
    ]
    assert_rows_equal(
        ranges.selectExpr("file", "start", "end", "size(records)"), expected
    )


def test_read_decodes_only_selected_records_and_reports_corruption(
    spark, table, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    index = archive.write(
        table([(n, "u", random_text(n, 50)) for n in range(3)], PAGES_SCHEMA).coalesce(
            1
        )
    )
    middle_record = index.filter("page_id = 1").first()
    # Deliberately corrupt one byte.
    data = bytearray((tmp_path / middle_record.file).read_bytes())
    data[middle_record.offset + middle_record.length // 2] ^= 0xFF
    (tmp_path / middle_record.file).write_bytes(data)
    assert_rows_equal(
        archive.read(index.filter("page_id != 1")).select("page_id"), [(0,), (2,)]
    )
    with pytest.raises(
        PythonException, match=f"Damaged record at offset {middle_record.offset}"
    ):
        archive.read(index).collect()


def test_index_of_external_files_matches_index_built_on_write(spark, table, tmp_path):
    pages = table(
        [
            (n, f"http://a.example/{n}", random_text(n % 4, 30_000 * (n % 4)))
            for n in range(6)
        ],
        PAGES_SCHEMA,
    )
    written = Archive(spark, str(tmp_path)).write(pages.coalesce(1))
    external = Archive(spark, str(tmp_path / "records"))
    rebuilt = external.adopt(
        [file.name for file in (tmp_path / "records").iterdir()]
    ).filter("record_type != 'warcinfo'")
    common_columns = ["record_id", "url", "payload_digest", "offset", "length"]
    assert_rows_equal(
        rebuilt.select(*common_columns), rows_of(written.select(*common_columns))
    )
    assert_rows_equal(external.pages(rebuilt), rows_of(pages))


def test_scan_rejects_truncated_file():
    data = warc_records.encode({"WARC-Type": "resource"}, b"content", 1) * 2
    assert [record.block for *_, record in warc_records.scan(io.BytesIO(data))] == [
        b"content"
    ] * 2
    with pytest.raises(ValueError, match=f"offset {len(data) // 2}"):
        list(warc_records.scan(io.BytesIO(data[:-1])))


def test_decode_rejects_payload_digest_mismatch():
    headers = {
        "WARC-Type": "response",
        "WARC-Payload-Digest": f"sha1:{warc_records.sha1_base32(b'one')}",
    }
    assert (
        warc_records.decode(
            warc_records.encode(headers, warc_records.http_head(3) + b"one", 1)
        ).payload
        == b"one"
    )
    with pytest.raises(ValueError, match="digest"):
        warc_records.decode(
            warc_records.encode(headers, warc_records.http_head(3) + b"two", 1)
        )


def test_write_appends_and_accepts_empty_input(spark, table, tmp_path):
    archive = Archive(spark, str(tmp_path))
    assert archive.read(archive.write(table([], PAGES_SCHEMA))).count() == 0
    for page_id in (1, 2):
        archive.write(table([(page_id, "u", "text")], PAGES_SCHEMA))
    assert_rows_equal(
        archive.pages(archive.index()), [(1, "u", "text"), (2, "u", "text")]
    )
