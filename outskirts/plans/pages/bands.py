"""Detect unusually high or low daily user activity with Bollinger bands."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.sql import double
from outskirts.operators.bands import (
    SPAN,
    WEIGHT,
    Series,
    bollinger_bands,
    breaches,
    count_per_period,
    percent_b,
    smooth,
)
from outskirts.operators.frequency import group_counts
from outskirts.scratch import checkpointed
from outskirts.sources.logs import parse_page_log, read_line_table, read_text_lines
from outskirts.sources.tables import read_table

USER_DAYS = Series(by=["user_id"], period="date", value="pages")
USER_BUCKETS = 16
BANDS_SCHEMA = "user_id bigint, date date, pages bigint, midband double, ub double, lb double, pct_b double"


@dataclass(frozen=True)
class PageLog:
    """Source configuration for page views, optionally filtered to a single ``user``.

    Reads the raw log line table in ``data_dir``, or the log files in that directory if ``text_files`` is set.
    """

    user: int | None = None
    text_files: bool = False

    def views(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and parse the selected page views, dropping malformed lines."""
        views_df = page_views(
            read_text_lines(spark, data_dir)
            if self.text_files
            else _read_page_log_lines(spark, data_dir)
        )
        return (
            views_df
            if self.user is None
            else views_df.filter(F.col("user_id") == self.user)
        )


def page_views(lines_df: DataFrame) -> DataFrame:
    """Parse the page log, dropping malformed lines."""
    return parse_page_log(lines_df).filter("NOT is_malformed")


def daily_pages(lines_df: DataFrame) -> DataFrame:
    """Count page views per user and date from batch or streaming log lines. Dates with no views are omitted."""
    return _count_daily_views(page_views(lines_df))


def page_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw page log line into typed columns, flagging malformed lines."""
    return parse_page_log(_read_page_log_lines(spark, data_dir)).drop("line")


def user_activity_bands(
    spark: SparkSession,
    log_dir: str,
    span: float = SPAN,
    weight: float = WEIGHT,
    user: int | None = None,
) -> DataFrame:
    """Compute daily page views, Bollinger bands and %b from a log directory, for all users or a single ``user``."""
    return bollinger_bands(
        _count_daily_views(PageLog(user, text_files=True).views(spark, log_dir)),
        USER_DAYS,
        span,
        weight,
    )


def user_band_breaches(
    spark: SparkSession,
    data_dir: str,
    span: float = SPAN,
    weight: float = WEIGHT,
    log: PageLog = PageLog(),
) -> DataFrame:
    """Return the days on which a user's page views breached their bands, with the breach direction."""
    return breaches(
        bollinger_bands(
            _count_daily_views(log.views(spark, data_dir)), USER_DAYS, span, weight
        )
    )


def event_band_breaches(
    spark: SparkSession, data_dir: str, span: float = SPAN, weight: float = WEIGHT
) -> DataFrame:
    """Detect band breaches in each user's daily event counts from the structured ``events`` table."""
    daily_counts_df = count_per_period(
        read_table(spark, data_dir, "events"), USER_DAYS, "ts", "event_type"
    )
    return breaches(bollinger_bands(daily_counts_df, USER_DAYS, span, weight))


def band_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    spans: Sequence[int] = (7, 14, 30),
    weights: Sequence[float] = (1.5, 2, 3),
) -> DataFrame:
    """Count the alerts each combination of span and weight would raise, for parameter tuning."""
    daily_counts_df = checkpointed(daily_pages(_read_page_log_lines(spark, data_dir)))
    return reduce(
        DataFrame.union,
        (_count_alerts_by_weight(daily_counts_df, span, weights) for span in spans),
    )


def breach_day_drilldown(
    spark: SparkSession,
    data_dir: str,
    span: float = SPAN,
    weight: float = WEIGHT,
    log: PageLog = PageLog(),
) -> DataFrame:
    """Count distinct endpoints, distinct IPs and first-seen IPs for each day a user exceeded the upper band."""
    user_day_key = ["user_id", "date"]
    view_counts_df = checkpointed(
        log.views(spark, data_dir)
        .groupingSets(
            [[*user_day_key, "endpoint"], [*user_day_key, "source_ip"]],
            *user_day_key,
            "endpoint",
            "source_ip",
        )
        .count()
    )
    daily_counts_df = checkpointed(
        view_counts_df.groupBy(*user_day_key).agg(
            F.expr("sum(nvl2(endpoint, count, 0)) AS pages"),
            F.expr("count(endpoint) AS distinct_endpoints"),
            F.expr("count(source_ip) AS distinct_ips"),
        )
    )
    first_seen_df = (
        view_counts_df.filter("source_ip IS NOT NULL")
        .groupBy("user_id", "source_ip")
        .agg(F.expr("min(date) AS date"))
    )
    return (
        bollinger_bands(daily_counts_df, USER_DAYS, span, weight, idle_rows=False)
        .filter("pct_b > 1")
        .select(*user_day_key, "pages", "pct_b")
        .join(daily_counts_df.drop("pages"), user_day_key, "left")
        .join(
            group_counts(first_seen_df, user_day_key, name="new_ips"),
            user_day_key,
            "left",
        )
        .fillna(0, ["new_ips"])
    )


def _read_page_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, "page_log_lines")


def _count_daily_views(views_df: DataFrame) -> DataFrame:
    return count_per_period(views_df, USER_DAYS, "date", "endpoint")


def _count_alerts_by_weight(
    daily_counts_df: DataFrame, span: int, weights: Sequence[float]
) -> DataFrame:
    """Return one row of alert counts per weight, smoothing the series only once."""
    user_aggs = [F.expr("count_if(std > 0) AS scored")]
    total_exprs = []
    for index, weight in enumerate(weights):
        user_aggs += [
            F.expr(f"count_if({percent_b(weight)} > 1) AS above{index}"),
            F.expr(f"count_if({percent_b(weight)} < 0) AS below{index}"),
        ]
        total_exprs.append(f"""struct({span} AS span, {double(weight)} AS weight,
                       coalesce(sum(scored), 0) AS scored_days,
                       coalesce(sum(above{index}), 0) AS days_above,
                       coalesce(sum(below{index}), 0) AS days_below,
                       count_if(above{index} + below{index} > 0) AS users_flagged)""")
    user_counts_df = (
        smooth(daily_counts_df, USER_DAYS, span).groupBy("user_id").agg(*user_aggs)
    )
    return user_counts_df.selectExpr(f"inline(array({', '.join(total_exprs)}))")
