"""Streaming jobs for the page view text log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.bands import SPAN, WEIGHT, bollinger_bands, breaches
from outskirts.plans.pages.bands import (
    BANDS_SCHEMA,
    USER_BUCKETS,
    USER_DAYS,
    daily_pages,
)
from outskirts.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from outskirts.streaming.inbox import Inbox


def stream_user_daily_pages(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Upsert daily page counts per user. Late-arriving lines count towards their event date."""
    pages_df = daily_pages(inbox.rows(spark, "page_log_lines"))
    job_dir = f"{output_dir}/user_daily_pages"
    counts_table = KeyedTable(
        spark, f"{job_dir}/rows", pages_df.schema, ["user_id", "date"]
    )
    inbox.update(pages_df, job_dir, counts_table.merge)
    return counts_table.read()


def stream_band_breaches(
    spark: SparkSession,
    inbox: Inbox,
    output_dir: str,
    span: float = SPAN,
    weight: float = WEIGHT,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Maintain a table of daily page counts that breach their user's Bollinger bands.

    A late-arriving line changes all subsequent bands for its user, so each micro-batch replaces the alerts of
    the affected users only. This inserts, updates and deletes alerts in one merge. Each combination of span and
    weight has its own table. User histories are partitioned into ``buckets``, fixed on the first run, and a
    batch reads only the buckets containing its users.
    """
    pages_df = daily_pages(inbox.rows(spark, "page_log_lines"))
    job_dir = f"{output_dir}/band_breaches-{span:g}-{weight:g}"
    counts_table = KeyedTable(
        spark,
        f"{job_dir}/daily_pages",
        pages_df.schema,
        ["user_id", "date"],
        buckets=buckets,
    )
    alerts_table = KeyedTable(
        spark, f"{job_dir}/rows", f"{BANDS_SCHEMA}, side string", ["user_id"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        users_df = (
            counts_table.store.read(counts_table.merge(batch_df))
            .select("user_id")
            .distinct()
        )
        alerts_df = breaches(
            bollinger_bands(
                counts_table.read_matching(users_df), USER_DAYS, span, weight
            )
        )
        alerts_table.merge(
            alerts_df.unionByName(
                users_df.withColumn(TOMBSTONE_COLUMN, F.lit(True)),
                allowMissingColumns=True,
            )
        )

    inbox.update(pages_df, job_dir, process_batch)
    return alerts_table.read()
