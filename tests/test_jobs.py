"""Tests for persisted job outputs and job parameters. All rows and log lines are synthetic."""

import math
import re
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from outskirts import cli
from outskirts.definitions import load_sql_definition
from outskirts.operators.bands import bollinger_bands
from outskirts.plans.activity import log, profile, segment
from outskirts.plans.landing import land_raw_log
from outskirts.plans.measurements.incremental import (
    measure_statistics_history,
    merge_measure_delivery,
)
from outskirts.plans.measurements.outliers import measurement_outlier_report
from outskirts.plans.pages.bands import USER_DAYS, daily_pages, user_activity_bands
from outskirts.plans.pages.incremental import merge_band_delivery
from outskirts.plans.properties import register, sales
from outskirts.plans.web import frequencies, requests
from outskirts.sources.keyed_table import KeyedTable
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import SCHEMAS, read_table
from tests.samples import access_line, cohort, make_hit, page_line
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, rows_of


def test_clean_activity_log_reads_saved_extract(spark, raw_tables, tmp_path):
    input_dir = raw_tables(
        page_hits=[make_hit(1), make_hit(2, cohort_id=9, time="25:61:00")],
        cohorts=[cohort(1, "Adamant")],
    )
    log.activity_log_extract(spark, input_dir, str(tmp_path))
    cleaned = log.clean_activity_log(spark, str(tmp_path / "no-source"), str(tmp_path))
    expected = [(1, "Adamant", "Monday", True), (2, None, None, False)]
    assert_rows_equal(
        cleaned.select("row_id", "cohort", "weekday", "is_data_science"), expected
    )


def test_malformed_log_lines_are_quarantined_and_rerun_overwrites_table(
    spark, table, tmp_path
):
    (tmp_path / "a.log").write_text(
        "\n".join(
            [access_line("a", "/x?page=3"), "cut off", "", access_line("a", "/x")]
        )
    )
    manual_requests = table(
        [("b", "[never]", '"GET /y?page=1"', 301, 2**20, None, '"kit"')],
        SCHEMAS["manual_requests"],
    )
    output_dir = str(tmp_path / "out")
    requests.clean_access_log(spark, str(tmp_path / "a.log"), output_dir)
    cleaned = requests.clean_access_log(
        spark, str(tmp_path / "a.log"), output_dir, manual_requests
    )
    logged_row = (datetime(2024, 6, 17, 15), "a", "GET /x", 200, 0, None, "kit", 0.0)
    assert_rows_equal(
        cleaned,
        [logged_row, logged_row, (None, "b", "GET /y", 301, 2**20, None, "kit", 1.0)],
    )
    assert_rows_equal(
        requests.quarantined_lines(spark, output_dir), [("",), ("cut off",)]
    )


def test_reports_require_only_landed_log_files(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    for name in ("a.log", "b.log"):
        (tmp_path / "logs" / name).write_text(
            "\n".join(map(access_line, ["busy", "busy", name]))
        )
    landed = land_raw_log(
        spark, str(tmp_path / "logs"), "access_log_lines", str(tmp_path)
    )
    assert landed.select("line_id").distinct().count() == 6
    report = frequencies.ip_frequency_report(spark, str(tmp_path)).select(
        "ip", "requests", "is_rare"
    )
    assert_rows_equal(
        report, [("busy", 4, False), ("a.log", 1, True), ("b.log", 1, True)]
    )


def test_planted_request_check_accepts_literal_rows(spark, raw_tables):
    input_dir = raw_tables(
        access_log_lines=list(enumerate([access_line("busy", "/x")] * 9))
    )
    injected_rows = [("busy", "", None, 200, size, None, None) for size in (None, 1000)]
    injected_rows.append(("new", "", "GET /x", *[None] * 4))
    result = frequencies.planted_request_check(spark, input_dir, injected_rows)
    expected = [
        ("busy", 11, 2, None, False),
        ("busy", 11, 2, 3.0, True),
        ("new", 1, 10, None, True),
    ]
    assert_rows_equal(
        result.select("ip", "ip_requests", "same_requests", "size_z", "is_caught"),
        expected,
    )


def test_stored_matrix_has_one_column_per_status(spark, raw_tables, tmp_path):
    lines = [access_line("a", "/", status) for status in (200, 418, 418, 503)]
    input_dir = raw_tables(access_log_lines=list(enumerate(lines)), manual_requests=[])
    assert_rows_equal(
        frequencies.ip_status_matrix(spark, input_dir, str(tmp_path), [200, 404]),
        [("a", 1, None, 3)],
    )
    stored = get_named_store(spark, str(tmp_path), "ip_status_matrix").read()
    assert stored.first().asDict() == {
        "ip": "a",
        "status_200": 1,
        "status_418": 2,
        "status_503": 1,
    }


def test_activity_report_stores_counts_and_breaks_ties_by_earliest_hour(
    spark, raw_tables, tmp_path
):
    hits = [
        make_hit(1, time="09:00:00"),
        make_hit(2, time="07:00:00", ip="b"),
        make_hit(3, time=None, cohort_id=None),
    ]
    report = profile.activity_log_report(
        spark, raw_tables(page_hits=hits, cohorts=[cohort(1, "x")]), str(tmp_path)
    )
    assert_rows_equal(report, [(3, 1, 1, 1, 1, 7, 1, 7, 1)])
    expected = [("Monday", None, 2, "weekday")]
    for hour in (7, 9):
        expected += [(None, hour, 1, "hour"), ("Monday", hour, 1, "weekday_hour")]
    assert_rows_equal(
        get_named_store(spark, str(tmp_path), "hit_counts").read(), expected
    )


def test_train_test_partitions_and_scored_hits_are_stored(spark, raw_tables, tmp_path):
    hits = [make_hit(i) for i in range(9)] + [make_hit(9, time="03:00:00")]
    input_dir = raw_tables(page_hits=hits, cohorts=[cohort(1, "Bayes")])
    output_dir = str(tmp_path)
    split = segment.segment_train_test_split(spark, input_dir, output_dir)
    assert {Path(file).parent.name for file in split.inputFiles()} == {
        "split_name=train",
        "split_name=test",
    }
    segment.hour_rarity_model(spark, input_dir, output_dir)
    scored = (
        get_named_store(spark, output_dir, "scored_test_hits")
        .read()
        .select("row_id", "surprise")
    )
    assert_rows_equal(
        scored, [(7, math.log(175 / 8)), (8, math.log(175 / 8)), (9, math.log(175))]
    )


def test_pruned_parcels_preserve_column_order(spark, tmp_path):
    parcels = read_table(spark, data_dir("sf0.001"), "parcels")
    register.prune_missing(
        spark, data_dir("sf0.001"), str(tmp_path), column_share=0.8, row_share=1
    )
    not_null_mask = parcels.toPandas().notna()
    pruned_mask = not_null_mask.loc[:, not_null_mask.mean() >= 0.8]
    stored = get_named_store(spark, str(tmp_path), "pruned_parcels").read()
    assert (stored.columns, stored.count()) == (
        list(pruned_mask.columns),
        pruned_mask.all(axis=1).sum(),
    )


def test_home_features_raise_if_required_column_is_pruned(spark):
    extract = sales.live_sales(spark, data_dir("sf0.001")).withColumn(
        "yearbuilt", F.expr("double(NULL)")
    )
    with pytest.raises(ValueError, match="yearbuilt"):
        sales.build_home_features(extract)


def test_non_finite_logerrors_are_nulled_and_deduplicated(spark, table):
    parcels, codes = (
        read_table(spark, data_dir("sf0.001"), name)
        for name in ("parcels", "property_codes")
    )
    parcel_id = (
        parcels.where(
            "propertylandusetypeid = 261 AND latitude + longitude IS NOT NULL"
        )
        .first()
        .parcelid
    )
    transactions = [
        (parcel_id, error, date(2017, 1, day))
        for day, error in enumerate([None, math.inf, math.nan, 0.1], start=1)
    ]
    extract = sales.extract_sales(
        parcels, table(transactions, SCHEMAS["parcel_transactions"]), codes
    )
    assert_rows_equal(
        extract.select("logerror", "transactiondate"),
        [(None, date(2017, 1, 3)), (0.1, date(2017, 1, 4))],
    )


def test_bands_from_log_files_with_and_without_user_filter(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    log_dir = str(tmp_path / "logs")
    read_table(spark, input_dir, "page_log_lines").select("line").repartition(
        3
    ).write.text(log_dir)
    all_bands = user_activity_bands(spark, log_dir)
    assert_matches_sql(all_bands, load_sql_definition("user_bands"), input_dir)
    rows = rows_of(all_bands)
    assert_rows_equal(
        user_activity_bands(spark, log_dir, user=rows[0][0]),
        [row for row in rows if row[0] == rows[0][0]],
    )


def test_outlier_report_detects_numeric_csv_columns(spark, tmp_path):
    (tmp_path / "m.csv").write_text(
        "day,cups sold,empty\n"
        + "".join(f"Mon,{x},\n" for x in (1, 2, 3, 4, 100, "NaN"))
    )
    assert_rows_equal(
        measurement_outlier_report(spark, str(tmp_path)),
        [("cups sold", 5, 0, 1, 0, 1, 0, 0)],
    )
    assert_rows_equal(
        measurement_outlier_report(spark, str(tmp_path), ["empty"]),
        [("empty", *[0] * 7)],
    )


def test_overlapping_deliveries_upsert_hits_by_id(spark, table, raw_tables, tmp_path):
    input_dir = raw_tables(cohorts=[cohort(1, "Curie")])
    deliveries = {
        1: [make_hit(1), make_hit(2)],
        2: [make_hit(2, ip="corrected"), make_hit(3)],
    }
    for delivery_id in (1, 2, 2):
        hits = table(deliveries[delivery_id], SCHEMAS["page_hits"])
        stored = log.merge_activity_delivery(
            spark, hits, delivery_id, input_dir, str(tmp_path)
        )
    assert_rows_equal(
        stored.select("row_id", "ip", "delivery"),
        [(1, "a", 1), (2, "corrected", 2), (3, "a", 2)],
    )


def test_incremental_bands_match_full_recompute(spark, table, tmp_path):
    def make_log_lines(days_by_user: dict):
        return table(
            [
                (page_line(user, day),)
                for user, days in days_by_user.items()
                for day in days
            ],
            "line string",
        )

    old_lines = make_log_lines({1: [10, 12], 2: [10, 12], 3: [10, 12, 14], 4: [10]})
    new_lines = make_log_lines({1: [7], 2: [15], 3: [11, 12], 5: [1]})
    merge_band_delivery(spark, old_lines, "old", str(tmp_path))
    merge_band_delivery(spark, new_lines, "new", str(tmp_path))
    merged = merge_band_delivery(spark, new_lines, "new", str(tmp_path))
    assert_rows_equal(
        merged.drop("pages_before"),
        rows_of(bollinger_bands(daily_pages(old_lines.union(new_lines)), USER_DAYS)),
    )
    extended = merged.where("user_id = 2").selectExpr("day(date)", "pages_before")
    assert_rows_equal(
        extended, [(10, 1), (11, 0), (12, 1), (13, None), (14, None), (15, None)]
    )


def test_single_user_delivery_reads_only_matching_files(
    spark, table, tmp_path, monkeypatch
):
    scanned_files = []
    read_matching = KeyedTable.read_matching

    def spy_read_matching(*args):
        df = read_matching(*args)
        scanned_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(KeyedTable, "read_matching", spy_read_matching)
    for delivery_id, users in {"all": range(100), "one": [7], "other": [8]}.items():
        lines = table([(page_line(user, 1),) for user in users], "line string")
        merged = merge_band_delivery(spark, lines, delivery_id, str(tmp_path))
    assert 2 <= len(scanned_files) <= 3 and len(merged.inputFiles()) >= 18
    changes = merged.where("user_id BETWEEN 6 AND 8").select(
        "user_id", "pages", "pages_before"
    )
    assert_rows_equal(changes, [(6, 1, 1), (7, 2, 2), (8, 2, 1)])


def test_running_statistics_count_each_delivery_once(spark, table, tmp_path):
    deliveries = {"jan": [None], "feb": [1.0, 2.0], "mar": [10.0, math.nan]}
    for delivery_id in ("jan", "feb", "feb", "mar", "feb"):
        merge_measure_delivery(
            spark,
            table(zip(deliveries[delivery_id]), "x double"),
            delivery_id,
            str(tmp_path),
            ["x"],
        )
    expected = [
        ("x", 0, None, None, None, None, "jan"),
        ("x", 2, 1.5, 0.5, 1.0, 2.0, "feb"),
        ("x", 3, 13 / 3, np.std([1, 2, 10]), 1.0, 10.0, "mar"),
    ]
    assert_rows_equal(measure_statistics_history(spark, str(tmp_path)), expected)


def test_cli_passes_options_and_saves_result(spark, tmp_path):
    output_dir = str(tmp_path / "bounds")
    cli.main(
        [
            "iqr_bounds",
            "--data-dir",
            data_dir("sf0.001"),
            "--multipliers",
            "2",
            "4",
            "--save",
            output_dir,
        ],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).groupBy("k").count(), [(2.0, 5), (4.0, 5)]
    )


@pytest.mark.parametrize(
    ("arguments", "columns", "expected"),
    [
        (
            ["iqr_outliers", "--multipliers", "3"],
            ["day", "measure", "value"],
            [("d9", "cups sold", 90.0)],
        ),
        (
            ["sigma_outliers", "--columns", "cups sold", "--key", "day"],
            ["day", "sigma_level"],
            [("d9", 3)],
        ),
        (
            ["describe_measurements"],
            ["measure", "n", "median"],
            [("cups sold", 10, 5.0), ("price", 1, 0.5)],
        ),
        (
            ["nulls_by_column"],
            ["column_name", "number_missing_rows"],
            [("day", 0), ("cups sold", 0), ("price", 9)],
        ),
        (["nulls_by_row"], ["num_cols_missing", "num_rows"], [(0, 1), (1, 9)]),
        (
            ["prune_missing", "--key", "day"],
            ["day", "kept_columns"],
            [(f"d{n}", 2) for n in range(10)],
        ),
    ],
)
def test_cli_runs_jobs_on_arbitrary_csv(spark, tmp_path, arguments, columns, expected):
    lines = ["day,cups sold,price", *(f"d{n},5," for n in range(9)), "d9,90,0.5"]
    (tmp_path / "mine.csv").write_text("\n".join(lines))
    output_dir = str(tmp_path / "saved")
    cli.main(
        [
            *arguments,
            "--data-dir",
            str(tmp_path),
            "--table",
            "mine.csv",
            "--save",
            output_dir,
        ],
        spark,
    )
    assert_rows_equal(spark.read.parquet(output_dir).select(*columns), expected)


@pytest.mark.parametrize("job", ["user_band_breaches", "breach_day_drilldown"])
def test_cli_filters_log_file_by_user(spark, tmp_path, job):
    days = [*range(1, 21), *[20] * 9]
    (tmp_path / "a.log").write_text(
        "\n".join(page_line(user, day) for user in (1, 2) for day in days)
    )
    output_dir = str(tmp_path / "saved")
    cli.main(
        [
            job,
            "--data-dir",
            str(tmp_path / "a.log"),
            "--text-files",
            "--user",
            "2",
            "--save",
            output_dir,
        ],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("user_id", "date", "pages"),
        [(2, date(2024, 1, 20), 10)],
    )


def test_cli_reads_batch_and_streaming_inputs(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.log").write_text(page_line(4242, 1))
    input_dir = str(tmp_path / "in")
    output_args = ["--output-dir", str(tmp_path / "out")]
    cli.main(
        [
            "merge_band_delivery",
            "--lines",
            f"text:{input_dir}",
            "--delivery",
            "first",
            *output_args,
        ],
        spark,
    )
    cli.main(
        [
            "stream_user_daily_pages",
            "--inbox-dir",
            input_dir,
            "--file-format",
            "text",
            *output_args,
        ],
        spark,
    )
    assert capsys.readouterr().out.count("4242|2024-01-01|") == 2


@pytest.mark.parametrize(
    ("job", "table_names", "n_rows"),
    [
        ("activity_log_report", ["page_hits", "cohorts"], 1),
        ("describe_activity_log", ["page_hits", "cohorts"], 14),
        ("hour_rarity_model", ["page_hits", "cohorts"], 168),
        ("describe_response_sizes", ["access_log_lines", "manual_requests"], 2),
        ("ip_status_matrix", ["access_log_lines", "manual_requests"], 0),
        ("band_parameter_sweep", ["page_log_lines"], 9),
        ("iqr_bounds", ["stand_days"], 10),
        ("approx_iqr_bounds", ["stand_days"], 5),
        ("density_parameter_sweep", ["grocery_customers"], 6),
        ("property_features", ["parcels", "parcel_transactions", "property_codes"], 0),
    ],
)
def test_reports_return_expected_row_count_for_empty_tables(
    spark, raw_tables, job, table_names, n_rows
):
    input_dir = raw_tables(**{name: [] for name in table_names})
    assert len(cli.find_jobs()[job](spark, input_dir).collect()) == n_rows
