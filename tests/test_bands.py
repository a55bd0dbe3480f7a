from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from outskirts.operators.bands import (
    MINUTE,
    Series,
    bollinger_bands,
    breaches,
    count_per_period,
    smooth,
)
from tests.support import assert_rows_equal, physical_plan, rows_of

SERIES = Series(by=["who"], period="day", value="n")
START = date(1969, 6, 1)


def make_sparse_series(table, series: dict):
    """Build a DataFrame of daily values, omitting zeros except on the first and last day of each series."""
    rows = [
        (key, START + timedelta(day), int(n))
        for key, values in series.items()
        for day, n in enumerate(values)
        if n or day in (0, len(values) - 1)
    ]
    return table(rows, "who string, day date, n bigint")


def test_bands_match_known_values(table):
    bands = bollinger_bands(
        make_sparse_series(table, {"a": [2, 0, 4, 4, 20]}), SERIES, span=3, weight=1
    )
    expected = [
        (2, 2.0, None, None),
        (0, 0.666667, 1.414214, 0.264298),
        (4, 2.571429, 2.329929, 0.806570),
        (4, 3.333333, 1.772811, 0.688025),
        (20, 11.935484, 10.439998, 0.886232),
    ]
    assert_rows_equal(
        bands.selectExpr("n", "midband", "ub - midband", "pct_b"),
        expected,
        absolute=1e-6,
    )


@pytest.mark.parametrize("span", [1.05, 7, 30, 20_000])
def test_long_series_match_pandas_ewm(table, span):
    rng = np.random.default_rng(7)
    series = {
        "busy": rng.poisson(20, 3500),
        "sporadic": rng.poisson(3, 6000) * (rng.random(6000) < 0.02),
        "silent for blocks": np.concatenate([[5, 9], np.zeros(4000), [1, 0, 700]]),
        "signed": rng.integers(-50, 50, 1500),
        None: np.array([3]),
    }
    expected = []
    for key, values in series.items():
        ewm = pd.Series(values, dtype=float).ewm(span=span)
        for day, (n, mean, std) in enumerate(zip(values, ewm.mean(), ewm.std())):
            expected.append(
                (key, START + timedelta(day), int(n), mean, std if day else None)
            )
    assert_rows_equal(
        smooth(make_sparse_series(table, series), SERIES, span).drop("deviation"),
        expected,
    )


def test_large_offset_does_not_cause_precision_loss(table):
    noise = np.random.default_rng(8).integers(1, 4, 2500)
    bands = bollinger_bands(
        make_sparse_series(table, {"low": noise, "high": noise + 10**14}), SERIES
    )
    rows = rows_of(bands.select("who", "day", "pct_b"))
    assert [row[1:] for row in rows[:2500]] == [row[1:] for row in rows[2500:]]


def test_bands_have_zero_width_only_until_first_change(table):
    series = {
        "steady": [3] * 2500,
        "settled": [1] + [3] * 3999,
        "silent": [1] + [0] * 3999,
    }
    bands = bollinger_bands(make_sparse_series(table, series), SERIES, span=7)
    counts = bands.groupBy("who").agg({"pct_b": "count"})
    assert_rows_equal(counts, [("steady", 0), ("settled", 3999), ("silent", 3999)])
    assert (
        bands.where("who = 'steady' AND ub = 3 AND lb = 3 AND midband = 3").count()
        == 2499
    )
    assert breaches(bands).isEmpty()


def test_idle_periods_affect_bands_even_when_their_rows_are_omitted(table):
    counts = make_sparse_series(table, {"a": [10, 11] * 20 + [0, 10] + [0] * 50 + [10]})
    dense_bands = bollinger_bands(counts, SERIES)
    assert_rows_equal(
        bollinger_bands(counts, SERIES, idle_rows=False),
        rows_of(dense_bands.where("n > 0")),
    )
    side_by_day = dict(rows_of(breaches(dense_bands).select("day", "side")))
    assert (
        side_by_day[START + timedelta(40)] == "below"
        and side_by_day[START + timedelta(92)] == "above"
    )


def test_day_with_only_null_values_extends_series(table):
    hits = [(1, 0, "a"), (1, 23, "b"), (3, 0, "a"), (4, 0, None)]
    rows = [("u", datetime(2024, 1, day, hour), page) for day, hour, page in hits]
    rows += [("u", None, "a"), (None, datetime(2024, 1, 1), "a")]
    counts = count_per_period(
        table(rows, "who string, at timestamp_ntz, page string"), SERIES, "at", "page"
    )
    assert_rows_equal(
        bollinger_bands(counts, SERIES).selectExpr("day(day)", "n"),
        [(1, 2), (2, 0), (3, 1), (4, 0)],
    )


def test_truncates_to_minute_before_and_after_epoch(table):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(1970, 1, 1, 0, 0, 59, tzinfo=UTC),
    ]
    counts = count_per_period(
        table(zip(timestamps), "at timestamp"), Series([], "minute", "n", MINUTE), "at"
    )
    assert_rows_equal(
        counts, [(datetime(1969, 12, 31, 23, 59), 1), (datetime(1970, 1, 1), 1)]
    )


def test_long_gap_is_split_across_partitions(table):
    counts = table(
        [(datetime(year, 1, 1, tzinfo=UTC), 1) for year in (2023, 2024)],
        "minute timestamp, n int",
    )
    bands = bollinger_bands(counts, Series([], "minute", "n", MINUTE))
    partition_sizes = [
        size for _, size in bands.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 365 * 1440 + 1
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_input_is_scanned_once(spark, table, tmp_path):
    make_sparse_series(table, {"a": [1, 2, 3]}).write.parquet(str(tmp_path / "hits"))
    counts = count_per_period(spark.read.parquet(str(tmp_path / "hits")), SERIES, "day")
    bands = bollinger_bands(counts, SERIES)
    bands.collect()
    assert physical_plan(bands).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_span_one_returns_value_as_midband_with_null_bands(table):
    bands = bollinger_bands(make_sparse_series(table, {"a": [2, 0, 4]}), SERIES, span=1)
    assert_rows_equal(
        bands.select("n", "midband", "ub", "pct_b"),
        [(n, float(n), None, None) for n in (2, 0, 4)],
    )
