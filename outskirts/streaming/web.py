"""Streaming jobs for web server access logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.frequency import MAX_RARE_COUNT
from outskirts.plans.web.requests import REQUEST_COLUMNS, classify_log_lines
from outskirts.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from outskirts.sources.logs import parse_access_log
from outskirts.streaming.inbox import Inbox


def stream_access_log_ingest(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Append incoming lines to the request table, quarantining invalid lines with their raw text.

    Both outputs retain ``source_file``, the only lineage available for lines read from text files.
    """
    classified_df = classify_log_lines(inbox.rows(spark, "access_log_lines"))
    ingested_df = inbox.append(
        classified_df, f"{output_dir}/ingested_requests", partition_by=["part"]
    )
    return ingested_df.filter("part = 'clean'").select("line_id", *REQUEST_COLUMNS)


def stream_rare_ips(
    spark: SparkSession,
    inbox: Inbox,
    output_dir: str,
    rare_at_most: int = MAX_RARE_COUNT,
) -> DataFrame:
    """Maintain a watchlist of rare IPs, permanently removing any that exceed ``rare_at_most`` requests."""
    stats_df = (
        parse_access_log(inbox.rows(spark, "access_log_lines"))
        .filter("NOT is_malformed")
        .groupBy("ip")
        .agg(
            F.count("*").alias("requests"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    job_dir = f"{output_dir}/rare_ips-{rare_at_most}"
    watchlist = KeyedTable(spark, f"{job_dir}/rows", stats_df.schema, ["ip"])
    inbox.update(
        stats_df.withColumn(TOMBSTONE_COLUMN, F.expr(f"requests > {rare_at_most}")),
        job_dir,
        watchlist.merge,
    )
    return watchlist.read()
