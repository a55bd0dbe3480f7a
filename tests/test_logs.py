"""Tests for log reading and parsing. All log lines, including the corrupted ones, are synthetic."""

import gzip
import random
from datetime import date, datetime

from outskirts.sources.logs import parse_access_log, parse_page_log, read_text_lines
from tests.support import assert_rows_equal, physical_plan

LINE = '192.0.2.1 - - [17/Jun/2024:15:23:31 +0000] "GET /a HTTP/1.1" 200 34 "-" "kit/2"'
FIELDS = (
    "192.0.2.1",
    datetime(2024, 6, 17, 15, 23, 31),
    "GET /a HTTP/1.1",
    200,
    34,
    None,
    "kit/2",
    False,
)


def assert_parsed_fields(table, parse, cases: dict) -> None:
    assert_rows_equal(
        parse(table(zip(cases), "line string")),
        [(line, *fields) for line, fields in cases.items()],
    )


def test_page_log_fields(table):
    day = date(2023, 7, 14)
    cases = {
        "2023-07-14 09:27:32 a/b 123 14 10.0.0.1": (
            day,
            "a/b",
            123,
            14,
            "10.0.0.1",
            False,
        ),
        "2023-07-14\tx\vNA\f1 x null": (day, "NA", 1, None, "null", False),
        "2023-07-14   1  ": (day, None, 1, None, None, False),
        "2023-07-14 t no\u00a0break 1 2 ip": (day, "no\u00a0break", 1, 2, "ip", False),
        "2023-07-14 t my notes 1 2 ip": (day, "my", None, 1, "2", True),
        "2023-07-14 t a 1 2 ip ": (day, "a", 1, 2, "ip", True),
        "2023-07-14 t a 1": (day, "a", 1, None, None, True),
        "2023-02-30 t a 1 2 ip": (None, "a", 1, 2, "ip", True),
        "": (None, None, None, None, None, True),
    }
    assert_parsed_fields(table, parse_page_log, cases)


def test_well_formed_access_lines(table):
    cases = {
        LINE: FIELDS,
        LINE + ' "extra " field': FIELDS,
        LINE + " ": FIELDS,
        '- "u [ [no "clock] "" 099 - "[é]\u0085" "-"': (
            "-",
            None,
            "",
            99,
            None,
            "[é]\u0085",
            None,
            False,
        ),
        'a b c [] "-" 200 0 "$1 \\" " "': (
            "a",
            None,
            None,
            200,
            0,
            "$1 \\",
            " ",
            False,
        ),
        LINE.replace("kit/2", "x" * 200_000): (*FIELDS[:6], "x" * 200_000, False),
    }
    assert_parsed_fields(table, parse_access_log, cases)


def test_malformed_access_lines_have_null_fields(table):
    mutations = [
        ("200", "20"),
        ("200", "OK!"),
        ("34", "9" * 19),
        ("34", ""),
        ("/a", '/"a'),
        (" - -", "  -"),
        ("[", "[["),
    ]
    lines = [
        "",
        "restarted",
        LINE[:-1],
        LINE + "x",
        " " + LINE,
        *(LINE.replace(*mutation) for mutation in mutations),
    ]
    assert_parsed_fields(
        table, parse_access_log, dict.fromkeys(lines, (None,) * 7 + (True,))
    )


def parse_without_regex(line: str) -> tuple:
    """Parse every access log field except the timestamp, without using regular expressions."""
    try:
        ip, ident, user, rest = line.split(" ", 3)
        timestamp, rest = rest.split("]", 1)
        prefix, request, status_and_size, referrer, separator, agent, suffix = (
            rest.split('"', 6)
        )
        leading, status, size, trailing = status_and_size.split(" ")
    except ValueError:
        return (None,) * 6 + (True,)
    valid_structure = (
        all((ip, ident, user))
        and timestamp.rfind("[") == 0
        and prefix == separator == " "
        and suffix[:1] in " "
    )
    valid_size = size == "-" or (size.isdigit() and len(size) <= 18)
    valid_status = status.isdigit() and len(status) == 3
    if not (
        valid_structure
        and leading == trailing == ""
        and status_and_size.isascii()
        and valid_status
        and valid_size
    ):
        return (None,) * 6 + (True,)
    request, size, referrer, agent = (
        None if field == "-" else field for field in (request, size, referrer, agent)
    )
    return ip, request, int(status), size and int(size), referrer, agent, False


def test_fuzzed_lines_match_reference_parser(table):
    rng, lines = random.Random(0), set()
    for _ in range(5000):
        chars = list(LINE)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(chars) + 1)
            chars[offset : offset + rng.randint(0, 2)] = rng.choice(
                ["", *' "[]-7\\$\t\u2028٣']
            )
        lines.add("".join(chars))
    assert_parsed_fields(
        table,
        lambda df: parse_access_log(df).drop("timestamp"),
        {line: parse_without_regex(line) for line in lines},
    )


def test_filters_do_not_reevaluate_regex(spark, tmp_path):
    (tmp_path / "a.log").write_text(LINE)
    parsed = parse_access_log(read_text_lines(spark, str(tmp_path)))
    assert (
        physical_plan(
            parsed.filter("NOT is_malformed AND size > 0 AND status = 200")
        ).count("regexp_replace")
        == 1
    )


def test_read_text_lines_handles_empty_lines_and_compressed_files(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"one\n\ntwo\r\n")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress("thr€e".encode()))
    assert_rows_equal(
        read_text_lines(spark, str(tmp_path)), zip(["one", "", "two", "thr€e"])
    )
