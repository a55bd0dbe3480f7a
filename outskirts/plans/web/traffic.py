"""Detect surges and outages in request volume over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.times import utc_date
from outskirts.operators.bands import (
    HOUR,
    MINUTE,
    SPAN,
    WEIGHT,
    Series,
    bollinger_bands,
    count_per_period,
)
from outskirts.plans.pages.bands import page_views
from outskirts.plans.web.requests import live_requests
from outskirts.sources.logs import read_line_table


def site_minute_bands(
    spark: SparkSession, data_dir: str, span: float = SPAN, weight: float = WEIGHT
) -> DataFrame:
    """Compute Bollinger bands on site-wide requests per minute, as one series without gaps or resets."""
    series = Series(by=[], period="minute_start", value="requests", grain=MINUTE)
    counts = count_per_period(live_requests(spark, data_dir), series, "timestamp")
    return bollinger_bands(counts, series, span, weight)


def ip_hourly_surges(
    spark: SparkSession, data_dir: str, span: float = SPAN, weight: float = WEIGHT
) -> DataFrame:
    """Return the hours in which an IP address's request count exceeds its own upper Bollinger band."""
    series = Series(by=["ip"], period="hour_start", value="requests", grain=HOUR)
    counts = count_per_period(live_requests(spark, data_dir), series, "timestamp")
    # Skip idle hours: they dominate the series for most IP addresses and can never be surges.
    return (
        bollinger_bands(counts, series, span, weight, idle_rows=False)
        .filter("pct_b > 1")
        .drop("lb")
    )


def daily_series_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the daily counts of the page log and access log, with null where a log lacks a date."""
    views = page_views(read_line_table(spark, data_dir, "page_log_lines"))
    daily_views = views.groupBy("date").agg(F.count("endpoint").alias("pages"))
    timestamped_requests = live_requests(spark, data_dir).filter(
        "timestamp IS NOT NULL"
    )
    daily_requests = timestamped_requests.groupBy(
        utc_date("timestamp").alias("date")
    ).agg(F.count("*").alias("requests"))
    return daily_views.join(daily_requests, "date", "full")
