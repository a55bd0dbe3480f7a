"""Detect visits with unusually many distinct endpoints, a sign of scraping."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts import limits
from outskirts.frames import get_max_partitions
from outskirts.operators.fences import OUTER, iqr_bounds
from outskirts.operators.joins import join_lookup, with_statistics
from outskirts.operators.sessions import with_sessions
from outskirts.plans.activity.log import parse_hit_timestamps
from outskirts.scratch import checkpointed, checkpoint_with_totals
from outskirts.sources.tables import fetch_once

SESSION_TIMEOUT_SECONDS = 1800


def sessionize_hits(
    hits: DataFrame, gap_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Aggregate raw hits into one row per visit, dropping hits without a user or a valid timestamp.

    A non-skewed user's hits are shuffled once, then sessionized and aggregated in one task. A skewed user's hits and
    per-visit distinct values are distributed across all tasks, which takes several shuffles.
    """
    parsed_hits = parse_hit_timestamps(hits).select(
        "user_id", "datetime", "endpoint", "ip"
    )
    skewed_users, n_skewed = _find_skewed_users(hits)
    if not n_skewed:
        return _aggregate_visits(parsed_hits, gap_seconds, sortable=True)
    non_skewed_hits = join_lookup(
        parsed_hits, skewed_users, ["user_id"], "anti", at_most=n_skewed
    )
    skewed_hits = checkpointed(
        join_lookup(parsed_hits, skewed_users, ["user_id"], "semi", at_most=n_skewed)
    )
    return _aggregate_visits(non_skewed_hits, gap_seconds, sortable=True).union(
        _aggregate_visits(skewed_hits, gap_seconds, sortable=False)
    )


def visit_outliers(
    spark: SparkSession,
    source: str,
    gap_seconds: int = SESSION_TIMEOUT_SECONDS,
    k: float = OUTER,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return all visits, flagging those whose distinct endpoint count exceeds the global upper IQR fence.

    A gap longer than ``gap_seconds`` ends a visit, and visits can span midnight. The fence is ``Q3 + k * IQR``.
    ``source`` is a directory of raw tables, or a ``jdbc:`` URL with connection ``properties``.
    """
    visits = checkpointed(
        sessionize_hits(fetch_once(spark, source, "page_hits", properties), gap_seconds)
    )
    upper_fence = iqr_bounds(visits, ["distinct_endpoints"], k).select("upper_bound")
    return with_statistics(visits, upper_fence).withColumn(
        "is_outlier", F.expr("distinct_endpoints > upper_bound")
    )


def _find_skewed_users(hits: DataFrame) -> tuple[DataFrame, int]:
    """Return the users whose hits exceed the per-task row limit or the average partition size, and the user count."""
    counts, _, n_hits = checkpoint_with_totals(
        hits.dropna(subset=["user_id"]).groupBy("user_id").count(), "count"
    )
    skew_threshold = min(
        limits.task_rows(hits), math.ceil(n_hits / get_max_partitions(hits))
    )
    return checkpoint_with_totals(
        counts.filter(f"count > {skew_threshold}").select("user_id")
    )


def _aggregate_visits(
    parsed_hits: DataFrame, gap_seconds: int, sortable: bool
) -> DataFrame:
    # Two count(DISTINCT) aggregates triple the rows and shuffle twice. collect_set avoids that, but must fit one task.
    distinct_count_sql = (
        "bigint(size(collect_set({})))" if sortable else "count(DISTINCT {})"
    )
    return (
        with_sessions(
            parsed_hits, ["user_id"], "datetime", gap_seconds, "visit", sortable
        )
        .groupBy("user_id", "visit")
        .agg(
            F.expr("min(datetime) AS visit_start"),
            F.expr("max(datetime) AS visit_end"),
            F.expr("count(*) AS hits"),
            F.expr(f"{distinct_count_sql.format('endpoint')} AS distinct_endpoints"),
            F.expr(f"{distinct_count_sql.format('ip')} AS distinct_ips"),
        )
        .drop("visit")
    )
