"""Test visits, rarity, case files, quarantine and audits against hand-computed results. All data is synthetic."""

import math
import random
import uuid
from datetime import date, datetime, timedelta

import pytest

from outskirts import cli
from outskirts.definitions import load_sql_definition
from outskirts.operators.rarity import rarity_scores
from outskirts.operators.sessions import with_sessions
from outskirts.plans.activity.log import activity_log_extract
from outskirts.plans.activity.visits import visit_outliers, sessionize_hits
from outskirts.plans.audits import extracts
from outskirts.plans.audits.extracts import ReconciliationError, extract_reconciliation
from outskirts.plans.audits.gaps import missing_value_audit
from outskirts.plans.measurements.quarantine import csv_outlier_quarantine
from outskirts.plans.pages.cases import stored_case_file, user_case_files
from outskirts.session import changed_settings
from outskirts.sources.store import Store
from outskirts.sources.tables import SCHEMAS, fetch_once
from tests.samples import cohort, make_hit, page_line
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    shuffle_sizes,
)


def test_staged_write_is_not_published_when_validation_fails(spark, table, tmp_path):
    store = Store(spark, str(tmp_path), "csv")
    with store.on_trial(table([(1,)], "id int")) as staged_df:
        assert_rows_equal(staged_df, [(1,)])
    with pytest.raises(KeyError), store.on_trial(table([(2,)], "id int")):
        raise KeyError
    assert_rows_equal(store.read(), [(1,)])


def test_visit_ends_only_when_inactivity_exceeds_session_gap(
    spark, raw_tables, tiny_limits
):
    # DST starts on 2024-03-10 in the Spark session time zone, skipping 02:00 to 03:00.
    previous_day, dst_day = "2024-03-09", "2024-03-10"
    hits = [
        make_hit(1, dst_day, "00:15:00", endpoint="", ip=None),
        make_hit(2, previous_day, "23:45:00"),
        make_hit(3, previous_day, "23:45:00", endpoint="Page", ip="b"),
        make_hit(4, dst_day, "00:45:01"),
        make_hit(5, dst_day, "01:50:00", user=8),
        make_hit(6, dst_day, "02:10:00", user=8, endpoint=None),
        make_hit(7, dst_day, "03:10:00", user=8),
        make_hit(8, dst_day, "25:00:00"),
        make_hit(9, user=None),
    ]
    expected = [
        (7, datetime(2024, 3, 9, 23, 45), 3, 3, 2, 2.0, True),
        (7, datetime(2024, 3, 10, 0, 45, 1), 1, 1, 1, 2.0, False),
        (8, datetime(2024, 3, 10, 1, 50), 2, 1, 1, 2.0, False),
        (8, datetime(2024, 3, 10, 3, 10), 1, 1, 1, 2.0, False),
    ]
    assert_rows_equal(
        visit_outliers(spark, raw_tables(page_hits=hits), k=1).drop("visit_end"),
        expected,
    )


def test_visit_outliers_match_sql_on_skewed_and_dirty_hits(
    spark, raw_tables, either_method
):
    choice, hits = random.Random(0).choice, []
    for user, n_hits in [(None, 50), (0, 300), *((user, 10) for user in range(1, 40))]:
        timestamp = datetime(2024, 3, 9, 23)
        for _ in range(n_hits):
            timestamp += timedelta(seconds=choice([0, 1, 900, 1800, 1801]))
            day, time = str(timestamp).split()
            fields = {
                "endpoint": choice([None, "", "a", "A", "a "]),
                "ip": choice([None, "", "b"]),
            }
            hits.append(
                make_hit(
                    len(hits),
                    day,
                    choice([*[time] * 18, None, "25:00:00"]),
                    user=user,
                    **fields,
                )
            )
    input_dir = raw_tables(page_hits=[*hits, *hits[::5]], cohorts=[])
    assert_matches_sql(
        visit_outliers(spark, input_dir),
        load_sql_definition("visit_outliers"),
        input_dir,
    )


@pytest.mark.parametrize("sortable", [False, True])
def test_zero_gap_creates_one_session_per_second(table, sortable):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(seconds=seconds) for seconds in (0, 0.9, 1, 1)
    ]
    events_df = table(
        [*((1, ts) for ts in timestamps), (1, None), (None, timestamps[0])],
        "actor int, at timestamp_ntz",
    )
    assert_rows_equal(
        with_sessions(events_df, ["actor"], "at", 0, "session", sortable).drop("actor"),
        zip(timestamps, [1, 1, 2, 2]),
    )


def test_sessionize_hits_shuffles_once_without_skew(table):
    plan = physical_plan(
        sessionize_hits(
            table([make_hit(n, user=n) for n in range(100)], SCHEMAS["page_hits"])
        )
    )
    assert plan.count("Exchange") == 1 and "Expand" not in plan


def test_sessionize_hits_does_not_shuffle_hot_key_to_single_task(table):
    visits_df = sessionize_hits(
        table(
            [make_hit(n, user=n if n < 20 else 0) for n in range(5000)],
            SCHEMAS["page_hits"],
        )
    )
    assert max(visit.hits for visit in visits_df.collect()) == 4981
    assert 0 < sum(shuffle_sizes(visits_df)) < 5000 * 8


def test_rarity_counts_null_as_value_and_breaks_ties_by_column_order(
    table, tiny_limits
):
    df = table([(None, 1), (None, 1), (None, None), ("", 2)], "host string, code int")
    common_row = (None, 1, math.log(4 / 3 * 2), "code", 2, False)
    rare_rows = [
        (None, None, math.log(4 / 3 * 4), "code", 1, True),
        ("", 2, math.log(16), "host", 1, True),
    ]
    assert_rows_equal(
        rarity_scores(df, ["host", "code"], rare_at_most=1),
        [common_row, common_row, *rare_rows],
    )


def test_case_file_lookup_does_not_require_source_log(spark, tmp_path):
    daily_page_counts = [1, 1, 1, 1, 1, 1, 1, 1, 9, 30, 1, 30]
    lines = [
        page_line(7, day)
        for day, n in enumerate(daily_page_counts, start=1)
        for _ in range(n)
    ]
    log_path = tmp_path / "pages.log"
    output_dir = str(tmp_path / "cases")
    log_path.write_text(
        "\n".join(
            [
                *lines,
                page_line(7, 9, endpoint=""),
                page_line(7, 9) + " extra",
                page_line(8, 9),
            ]
        )
    )
    anomalous_case = (
        7,
        date(2024, 1, 1),
        date(2024, 1, 12),
        78,
        3,
        0,
        2,
        2,
        date(2024, 1, 10),
        70,
    )
    normal_case = (8, date(2024, 1, 9), date(2024, 1, 9), 1, 0, 0, 0, 0, None, 0)
    assert_rows_equal(
        user_case_files(spark, str(log_path), output_dir, buckets=3),
        [anomalous_case, normal_case],
    )
    log_path.write_text("")
    assert_rows_equal(stored_case_file(spark, output_dir, 7), [anomalous_case])
    evidence_df = stored_case_file(spark, output_dir, 7, "evidence")
    assert_rows_equal(
        evidence_df.select("line"),
        zip([*lines[8:47], *lines[48:], page_line(7, 9, endpoint="")]),
    )
    assert (
        "bucket"
        in physical_plan(evidence_df)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )


def test_quarantines_extreme_rows_from_arbitrary_csv(spark, tmp_path):
    # Both tested columns have Q1 = 2 and Q3 = 4, so their upper IQR bounds are 7 (k = 1.5) and 10 (k = 3).
    rows = [
        ("a", 1, 1, 0),
        ("b", 2, 2, 0),
        ("c", 3, 3, 0),
        ("d", 4, 11, 0),
        ("e", 10, 4, 0),
        ("f", None, None, 99),
    ]
    csv_body = "\n".join(
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )
    (tmp_path / "in.csv").write_text(f"value,verdict,net.weight,zone\n{csv_body}")
    options = f"--path {tmp_path}/in.csv --key value --skip zone --output-dir {tmp_path} --save {tmp_path}/result"
    cli.main(["csv_outlier_quarantine", *options.split()], spark)
    expected = [
        *((key, "", "", "kept") for key in "abcf"),
        ("d", "", "net.weight", "quarantined"),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        [*expected, ("e", "verdict", "", "kept")],
    )
    classified_rows = [
        (*row, "quarantined" if row[0] == "d" else "kept") for row in rows
    ]
    assert_rows_equal(Store(spark, f"{tmp_path}/rows").read(), classified_rows)
    outliers = [
        ("e", "verdict", 1.5, 10.0, "high"),
        *(("d", "net.weight", k, 11.0, "high") for k in (1.5, 3.0)),
    ]
    assert_rows_equal(Store(spark, f"{tmp_path}/outliers").read(), outliers)


def test_missing_value_audit_writes_reports_and_pruned_table(spark, table, tmp_path):
    rows = [
        (0, "", math.inf),
        (1, "x", math.nan),
        (1, "x", None),
        (None, "y", None),
        (None, None, None),
    ]
    table(rows, "`a.b` int, Z string, gaps double").coalesce(1).write.parquet(
        f"{tmp_path}/t.parquet"
    )
    patterns_df = missing_value_audit(
        spark, "elsewhere", [f"{tmp_path}/t.parquet"], output_dir=str(tmp_path)
    )
    expected = [
        ("", 0, 1, 0.2, True),
        ("gaps", 1, 2, 0.4, True),
        ("a.b,gaps", 2, 1, 0.2, True),
    ]
    assert_rows_equal(
        patterns_df,
        [("t", *row) for row in [*expected, ("Z,a.b,gaps", 3, 1, 0.2, False)]],
    )
    assert_rows_equal(
        Store(spark, f"{tmp_path}/t/pruned").read(), [row[:2] for row in rows[:4]]
    )
    nulls_by_column = [("a.b", 2, 0.4), ("Z", 1, 0.2), ("gaps", 4, 0.8)]
    assert_rows_equal(
        Store(spark, f"{tmp_path}/t/nulls_by_column").read(), nulls_by_column
    )
    nulls_by_row = [(0, 1, 0.0), (1, 2, 1 / 3), (2, 1, 2 / 3), (3, 1, 1.0)]
    assert_rows_equal(Store(spark, f"{tmp_path}/t/nulls_by_row").read(), nulls_by_row)


def make_parcel(
    parcel_id: int, latitude: float = 1.0, land_use: int | None = 261
) -> tuple:
    return parcel_id, parcel_id, latitude, 1.0, 6037.0, land_use, *[None] * 29


SOURCE_TABLES = {
    "page_hits": [make_hit(1), make_hit(2), make_hit(3, cohort_id=9)],
    "cohorts": [cohort(1, "Adamant")],
    "parcels": [
        make_parcel(1),
        make_parcel(2, latitude=None, land_use=None),
        make_parcel(3, land_use=None),
    ],
    "parcel_transactions": [
        (1, None, None),
        (1, None, None),
        *((key, 0.5, None) for key in (1, 2, 3, 4, 4)),
    ],
    "property_codes": [("propertylanduse", 261, "House")],
}


def test_reconciliation_accounts_for_every_jdbc_source_row(spark, table, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for name, rows in SOURCE_TABLES.items():
        table(rows, SCHEMAS[name]).coalesce(1).write.jdbc(url, name)
    expected = [
        ("no_cohort", 0, 0),
        ("unknown_cohort", 1, 1),
        ("matched", 2, 2),
        ("merged", 2, 0),
        ("extracted", 2, 2),
    ]
    dropped = [(2, "unlocated", 0), (3, "other_land_use", 0), (4, "unknown_parcel", 1)]
    reconciliation_df = extract_reconciliation(spark, url, str(tmp_path)).drop(
        "source_table"
    )
    assert_rows_equal(
        reconciliation_df, [*expected, *((outcome, 1, 0) for _, outcome, _ in dropped)]
    )
    assert_rows_equal(
        Store(spark, f"{tmp_path}/dropped_sales")
        .read()
        .select("parcelid", "outcome", "n_merged"),
        dropped,
    )
    assert activity_log_extract(spark, "jdbc:nowhere", str(tmp_path)).count() == 3


def test_reconciliation_fails_when_extract_has_extra_rows(spark, raw_tables, tmp_path):
    input_dir = raw_tables(**SOURCE_TABLES | {"cohorts": 2 * SOURCE_TABLES["cohorts"]})
    with pytest.raises(ReconciliationError, match="4 matched hits instead of 2"):
        extract_reconciliation(spark, input_dir, str(tmp_path))
    assert not any(
        Store(spark, f"{tmp_path}/{name}_extract").versions()
        for name in ("activity_log", "property")
    )


def test_reconciliation_reads_each_source_hit_once(spark, raw_tables, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def patched_fetch_once(session, source, name, properties):
        df = fetch_once(session, source, name, properties)
        return df.mapInArrow(count_rows, df.schema) if name == "page_hits" else df

    monkeypatch.setattr(extracts, "fetch_once", patched_fetch_once)
    extract_reconciliation(spark, raw_tables(**SOURCE_TABLES))
    assert rows_read.value == len(SOURCE_TABLES["page_hits"])


def test_reconciliation_fails_when_extract_is_missing_rows(
    spark, raw_tables, monkeypatch
):
    original_load = Store._load
    monkeypatch.setattr(Store, "_load", lambda *args: original_load(*args).limit(2))
    with pytest.raises(ReconciliationError, match="The activity extract holds"):
        extract_reconciliation(spark, raw_tables(**SOURCE_TABLES))


DIRTY_SOURCE_TABLES = SOURCE_TABLES | {
    "page_hits": [
        make_hit(1),
        make_hit(1),
        make_hit(2, cohort_id=None),
        make_hit(3, None, None, 9, None, None, None),
    ],
    "cohorts": [
        cohort(1, None),
        cohort(None, ""),
        cohort(2, "Unused"),
        cohort(2, "Unused"),
    ],
    "parcel_transactions": [
        (None, 0.5, None),
        (1, math.nan, None),
        (1, None, None),
        (2, math.inf, None),
    ],
}


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
@pytest.mark.parametrize(
    "source",
    [DIRTY_SOURCE_TABLES, dict.fromkeys(SOURCE_TABLES, ())],
    ids=["odd", "empty"],
)
def test_reconciliation_matches_sql_on_dirty_and_empty_sources(
    spark, raw_tables, source, broadcast_bytes
):
    input_dir = raw_tables(**source)
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assert_matches_sql(
            extract_reconciliation(spark, input_dir),
            load_sql_definition("extract_reconciliation"),
            input_dir,
        )


def test_empty_inputs_return_no_rows(spark, table, raw_tables, tmp_path):
    input_dir = raw_tables(page_hits=[])
    (tmp_path / "in.csv").write_text("id,amount\n")
    (tmp_path / "pages.log").write_text("")
    assert_rows_equal(visit_outliers(spark, input_dir), [])
    assert_rows_equal(missing_value_audit(spark, input_dir, ["page_hits.parquet"]), [])
    assert_rows_equal(rarity_scores(table([], "host string"), ["host"]), [])
    assert_rows_equal(
        csv_outlier_quarantine(spark, f"{tmp_path}/in.csv", "id", str(tmp_path)), []
    )
    assert_rows_equal(
        user_case_files(spark, f"{tmp_path}/pages.log", str(tmp_path)), []
    )
