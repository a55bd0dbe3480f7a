"""Streaming aggregation of the course site's page hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.plans.activity.log import (
    is_data_science,
    parse_hit_timestamps,
    with_cohorts,
)
from outskirts.sources.keyed_table import KeyedTable
from outskirts.sources.tables import read_table
from outskirts.streaming.inbox import Inbox


def stream_cohort_hourly_hits(
    spark: SparkSession, inbox: Inbox, data_dir: str, output_dir: str
) -> DataFrame:
    """Upsert hit counts per cohort and wall-clock hour. The cohorts table is read from ``data_dir``."""
    hourly_df = (
        parse_hit_timestamps(inbox.rows(spark, "page_hits"))
        # Avoid date_trunc: it converts through the session time zone, where DST skips some hours.
        .groupBy(
            "cohort_id",
            F.expr("make_timestamp_ntz(year, month, day, hour, 0, 0) AS hour_start"),
        ).agg(F.count("ip").alias("hits"))
    )
    enriched_df = (
        with_cohorts(hourly_df, read_table(spark, data_dir, "cohorts"))
        .withColumnRenamed("name", "cohort")
        .select(
            "cohort_id",
            "hour_start",
            "cohort",
            is_data_science().alias("is_data_science"),
            "hits",
        )
    )
    job_dir = f"{output_dir}/cohort_hourly_hits"
    counts_table = KeyedTable(
        spark, f"{job_dir}/rows", enriched_df.schema, ["cohort_id", "hour_start"]
    )
    inbox.update(enriched_df, job_dir, counts_table.merge)
    return counts_table.read()
