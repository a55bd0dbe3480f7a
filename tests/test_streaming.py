"""Streaming job tests: run each job, interrupt it mid-batch, and restart it with additional backdated files."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from outskirts.operators.bands import bollinger_bands, breaches
from outskirts.plans.pages.bands import USER_DAYS, daily_pages
from outskirts.sources.keyed_table import KeyedTable
from outskirts.sources.tables import SCHEMAS
from outskirts.streaming.activity import stream_cohort_hourly_hits
from outskirts.streaming.inbox import Inbox
from outskirts.streaming.measurements import stream_fence_alerts
from outskirts.streaming.pages import stream_band_breaches, stream_user_daily_pages
from outskirts.streaming.web import stream_access_log_ingest, stream_rare_ips
from tests.samples import access_line, cohort, make_hit, page_line
from tests.support import assert_rows_equal, rows_of


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), files_per_batch=1, state_partitions=2)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(table, inbox):
    """Add a file to the inbox, with an mtime one year before the previous file's to simulate a backfill."""
    written_files = []

    def write_file(rows, table_name: str = "page_log_lines") -> None:
        table(rows, SCHEMAS[table_name]).coalesce(1).write.mode("append").parquet(
            inbox.inbox_dir
        )
        (new_file,) = set(Path(inbox.inbox_dir).glob("*.parquet")).difference(
            written_files
        )
        mtime = time.time() - len(written_files) * timedelta(days=366).total_seconds()
        os.utime(new_file, (mtime, mtime))
        written_files.append(new_file)

    return write_file


@pytest.fixture
def stop_after_storing(monkeypatch):
    """Run a job and inject a failure after a batch is merged but before it is committed to the checkpoint."""
    original_merge = KeyedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("stopped")

    def run_until_failure(job, *args) -> None:
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(KeyedTable, "merge", merge_then_fail)
            job(*args)

    return run_until_failure


def test_empty_inbox_returns_empty_tables(spark, inbox, output):
    assert stream_access_log_ingest(spark, inbox, output).isEmpty()
    assert stream_rare_ips(spark, inbox, output).isEmpty()


def test_each_line_is_ingested_or_quarantined_exactly_once(
    spark, inbox, output, deliver
):
    deliver([(1, access_line("a", "/x?page=2")), (2, "cut off")])
    stream_access_log_ingest(spark, inbox, output)
    # Clear the checkpoint's commit log to simulate a failure just before the batch was committed.
    for commit_file in Path(
        output, "ingested_requests", "progress", "commits"
    ).iterdir():
        commit_file.unlink()
    deliver([(3, access_line("a", "/x?page=2"))])
    ingested_df = stream_access_log_ingest(spark, inbox, output)
    assert_rows_equal(
        ingested_df.select("line_id", "request_method"), [(1, "GET /x"), (3, "GET /x")]
    )
    quarantine_df = spark.read.parquet(f"{output}/ingested_requests/rows").filter(
        "part = 'quarantine'"
    )
    assert_rows_equal(quarantine_df.select("line_id", "line"), [(2, "cut off")])
    assert Path(inbox.inbox_dir, Path(quarantine_df.first().source_file).name).exists()


def test_daily_counts_include_late_data_exactly_once(
    spark, inbox, output, deliver, stop_after_storing
):
    deliver(enumerate([page_line(1, 1), page_line(1, 30, endpoint=""), "cut off"]))
    stop_after_storing(stream_user_daily_pages, spark, inbox, output)
    deliver(enumerate([page_line(1, 1), page_line(2, 5)]))
    expected = [
        (1, date(2024, 1, 1), 2),
        (1, date(2024, 1, 30), 0),
        (2, date(2024, 1, 5), 1),
    ]
    assert_rows_equal(stream_user_daily_pages(spark, inbox, output), expected)
    assert (
        len(list(Path(output).glob("user_daily_pages/progress/state/0/[0-9]*")))
        == inbox.state_partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_polling_job_processes_new_files(spark, inbox, output, deliver):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_user_daily_pages, spark, replace(inbox, poll_seconds=0.2), output
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                deliver([(1, page_line(1, 1))])
                query.processAllAvailable()
            finally:
                query.stop()
    assert_rows_equal(future.result(), [(1, date(2024, 1, 1), 1)])


def test_late_data_retracts_and_adds_alerts(
    spark, inbox, output, deliver, stop_after_storing
):
    deliver(
        enumerate(
            page_line(user, day)
            for user in (1, 2, 3)
            for day in range(1, 21)
            if day != 15
        )
    )
    initial_alerts_df = stream_band_breaches(spark, inbox, output).selectExpr(
        "user_id", "day(date)", "side"
    )
    assert_rows_equal(initial_alerts_df, [(user, 15, "below") for user in (1, 2, 3)])

    deliver(enumerate([page_line(1, 15), *[page_line(2, 10)] * 9]))
    stop_after_storing(stream_band_breaches, spark, inbox, output)
    alerts_df = stream_band_breaches(spark, inbox, output)
    assert_rows_equal(
        alerts_df.selectExpr("user_id", "day(date)", "side"),
        [(2, 10, "above"), (3, 15, "below")],
    )
    batch_bands_df = bollinger_bands(
        daily_pages(spark.read.parquet(inbox.inbox_dir)), USER_DAYS
    )
    assert_rows_equal(alerts_df, rows_of(breaches(batch_bands_df)))


def test_frequent_ip_is_permanently_removed_from_rare_ips(
    spark, inbox, output, deliver, stop_after_storing
):
    deliver(
        enumerate(
            [access_line("leaves"), access_line("leaves"), access_line("stays", day=20)]
        )
    )
    stop_after_storing(stream_rare_ips, spark, inbox, output)
    deliver(
        enumerate(
            [
                access_line("leaves"),
                access_line("stays", day=11),
                access_line("timeless", day=31),
            ]
        )
    )
    deliver(enumerate([access_line("leaves")]))
    expected = [
        ("stays", 2, datetime(2024, 6, 11, 15), datetime(2024, 6, 20, 15)),
        ("timeless", 1, None, None),
    ]
    assert_rows_equal(stream_rare_ips(spark, inbox, output), expected)


def test_fences_are_fitted_once_and_reused_on_restart(
    spark, inbox, output, deliver, raw_tables, either_method
):
    def make_stand_day(row_id: int, month: int, temperature: float) -> tuple:
        return (
            row_id,
            1,
            date(2024, month, 1),
            None,
            temperature,
            None,
            5 if month > 6 else None,
            None,
            None,
        )

    history_dir = raw_tables(
        stand_days=[make_stand_day(i, 1, x) for i, x in enumerate([1, 2, 3, 4, 100])]
        + [make_stand_day(9, 7, 500)]
    )
    deliver(
        [
            make_stand_day(20, 8, 7),
            make_stand_day(21, 8, 7.1),
            make_stand_day(22, 8, float("inf")),
        ],
        "stand_days",
    )
    stream_fence_alerts(spark, inbox, history_dir, date(2024, 7, 1), output)
    deliver([make_stand_day(23, 8, -2)], "stand_days")
    alerts_df = stream_fence_alerts(
        spark, inbox, f"{history_dir}/gone", date(2024, 7, 1), output
    )
    assert_rows_equal(
        alerts_df,
        [
            (21, "temperature", 7.1, -1.0, 7.0, "high"),
            (23, "temperature", -2.0, -1.0, 7.0, "low"),
        ],
    )


def test_hourly_hits_keep_null_and_unknown_cohorts(
    spark, inbox, output, deliver, raw_tables, stop_after_storing
):
    raw_dir = raw_tables(cohorts=[cohort(1, "Darden")])
    cohort_ip_pairs = [(1, ""), (None, "a"), (9, None)]
    hits = [
        make_hit(row_id, "2024-03-10", "02:59:59", *pair)
        for row_id, pair in enumerate(cohort_ip_pairs)
    ]
    deliver(hits, "page_hits")
    stop_after_storing(stream_cohort_hourly_hits, spark, inbox, raw_dir, output)
    deliver([hits[1], make_hit(5, time="9h05")], "page_hits")
    hour = datetime(2024, 3, 10, 2)
    expected = [
        (1, hour, "Darden", True, 1),
        (None, hour, None, False, 2),
        (9, hour, None, False, 0),
    ]
    assert_rows_equal(
        stream_cohort_hourly_hits(spark, inbox, raw_dir, output), expected
    )
