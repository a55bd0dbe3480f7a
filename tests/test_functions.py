from datetime import date, datetime

from pyspark.sql import functions as F

from outskirts.functions import sql, text, times
from tests.support import assert_rows_equal


def assert_function_results(table, func, cases: dict) -> None:
    df = table(zip(cases), "value string")
    assert_rows_equal(df.select("value", func(F.col("value"))), cases.items())


def test_parse_date_requires_valid_date_in_strict_format(table):
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        "2023-02-29",
        "2023-2-3",
        "2023-01-01 ",
        "2023-01-01\n",
        "2023-01-01T00",
        "0000-01-01",
        "2023",
        "",
        None,
    ]
    assert_function_results(table, times.parse_date, valid | dict.fromkeys(invalid))


def test_parse_id_accepts_up_to_eighteen_ascii_digits(table):
    invalid = ["9" * 19, "-1", "+1", "1.0", " 1", "1\n", "١٢", "", None]
    assert_function_results(
        table, text.parse_id, {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid)
    )


def test_parse_log_time_applies_utc_offset_and_rejects_invalid_input(table):
    valid = {
        "17/Jun/2024:15:23:31 +0000": datetime(2024, 6, 17, 15, 23, 31),
        "31/Dec/2024:23:00:00-0500": datetime(2025, 1, 1, 4),
        "01/Sep/2024:00:00:00 +0530": datetime(2024, 8, 31, 18, 30),
    }
    invalid = [
        "31/Jun/2024:10:15:00 +0000",
        "17/JUN/2024:15:23:31 +0000",
        "17/Jun/2024:24:00:00 +0000",
        "17/Jun/2024:15:23:31  +0000",
        "17/Jun/2024:15:23:31 +0075",
        "17/Jun/2024:15:23:31 +2300",
        "17/Jun/2024:15:23:31",
        "7/Jun/2024:15:23:31 +0000",
        "",
        None,
    ]
    assert_function_results(table, times.parse_log_time, valid | dict.fromkeys(invalid))


def test_parse_local_time_preserves_time_in_dst_gap(table):
    rows = [
        ("2024-03-10", "02:30:00"),
        ("2024-03-10", "24:00:00"),
        ("2024-03-10", None),
        ("2024-03-10", "2:30:00"),
    ]
    parsed_df = table(rows, "d string, t string").select(
        times.parse_local_time(F.col("d"), F.col("t")).alias("at")
    )
    expected = [
        (datetime(2024, 3, 10, 2, 30), 2024, 3, 10, 2, "Sunday"),
        *[(None,) * 6] * 3,
    ]
    assert_rows_equal(parsed_df.withColumns(times.calendar_fields("at")), expected)


def test_utc_date_ignores_session_time_zone(table):
    cases = {
        "02/Jan/2024:00:10:00 +0000": date(2024, 1, 2),
        "31/Dec/1969:23:59:59 +0000": date(1969, 12, 31),
    }
    assert_function_results(
        table, lambda value: times.utc_date(times.parse_log_time(value)), cases
    )


def test_contains_any_is_literal_and_case_sensitive(table):
    cases = {
        "Adams": True,
        "ada": False,
        "x a.c": True,
        "abc": False,
        "": False,
        None: False,
    }
    assert_function_results(
        table, lambda value: text.contains_any(value, ["Ada", "a.c"]), cases
    )


def test_page_numbers_are_removed_in_one_pass(table):
    unchanged = ["/a?x=1&page=2", "/a?page=last", "/a?Page=2", None]
    cases = {
        "/a?page=2&x=1": "/a&x=1",
        "/a?page=1?page=22": "/a",
        "/a?pa?page=1ge=2": "/a?page=2",
    }
    assert_function_results(
        table, text.strip_page_number, cases | dict(zip(unchanged, unchanged))
    )


def test_generated_sql_escapes_identifiers_and_string_literals(table):
    name = "it's a `b.c` \\"
    df = table(
        zip([1.5, float("nan"), float("inf"), float("-inf"), None]), "x double"
    ).toDF(name)
    assert_rows_equal(
        df.selectExpr(sql.text(name), sql.finite_or_null(name)),
        [(name, 1.5), *[(name, None)] * 4],
    )
