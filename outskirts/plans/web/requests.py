"""Build a clean request table from web server access logs and manually entered requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.text import strip_brackets, strip_page_number, strip_quotes
from outskirts.functions.times import parse_log_time
from outskirts.operators.profile import schema_profile
from outskirts.sources.logs import parse_access_log, read_line_table, read_text_lines
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import has_table, read_table

BYTES_PER_MB = 1024 * 1024

_FIELDS = [
    "timestamp",
    "ip",
    "request_method",
    "status",
    "size",
    "destination",
    "request_agent",
]
REQUEST_COLUMNS = [*_FIELDS, "size_mb"]


def parse_manual_requests(manual_requests: DataFrame) -> DataFrame:
    """Convert manually entered requests to the parsed log schema."""
    return manual_requests.withColumn(
        "timestamp", parse_log_time(strip_brackets("time_text"))
    ).select(*_FIELDS)


def clean_requests(parsed_df: DataFrame) -> DataFrame:
    """Remove stray quotes and page numbers, and add ``size_mb``."""
    return parsed_df.withColumns(
        {
            "request_method": strip_page_number(strip_quotes("request_method")),
            "destination": strip_quotes("destination"),
            "request_agent": strip_quotes("request_agent"),
            "size_mb": F.expr(f"size / {BYTES_PER_MB}"),
        }
    )


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Parse and clean log lines, setting ``part`` to ``clean`` or ``quarantine``. Quarantined rows keep ``line``.

    Partitioning the output by ``part`` writes both partitions in one pass and commits them together.
    """
    return clean_requests(parse_access_log(lines)).selectExpr(
        "* EXCEPT (line, is_malformed)",
        "if(is_malformed, line, NULL) AS line",
        "if(is_malformed, 'quarantine', 'clean') AS part",
    )


def access_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw log line into typed columns and flag malformed lines."""
    return parse_access_log(read_line_table(spark, data_dir, "access_log_lines")).drop(
        "line"
    )


def live_requests(
    spark: SparkSession,
    data_dir: str,
    manual_requests: DataFrame | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Build the clean request table from the raw tables in ``data_dir``, or its log files if ``text_files`` is set.

    Appends ``manual_requests``, which defaults to the table of that name if it exists.
    """
    if manual_requests is None and has_table(spark, data_dir, "manual_requests"):
        manual_requests = read_table(spark, data_dir, "manual_requests")
    lines = (
        read_text_lines(spark, data_dir)
        if text_files
        else read_line_table(spark, data_dir, "access_log_lines")
    )
    parsed_df = parse_access_log(lines).filter("NOT is_malformed").select(*_FIELDS)
    return clean_requests(
        parsed_df
        if manual_requests is None
        else parsed_df.unionByName(parse_manual_requests(manual_requests))
    )


def clean_access_log(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    manual_requests: DataFrame | None = None,
) -> DataFrame:
    """Clean and store a directory of log files and any ``manual_requests``, quarantining malformed lines."""
    classified_df = classify_log_lines(read_text_lines(spark, log_dir))
    if manual_requests is not None:
        clean_manual_df = clean_requests(
            parse_manual_requests(manual_requests)
        ).withColumn("part", F.lit("clean"))
        classified_df = classified_df.unionByName(
            clean_manual_df, allowMissingColumns=True
        )
    store = get_named_store(spark, output_dir, "requests")
    stored_df = store.read(store.publish(classified_df, partition_by=["part"]))
    return stored_df.filter("part = 'clean'").select(*REQUEST_COLUMNS)


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the raw lines quarantined by the latest run of ``clean_access_log``."""
    return (
        get_named_store(spark, output_dir, "requests")
        .read()
        .filter("part = 'quarantine'")
        .select("line")
    )


def request_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the clean request table, and each column's type and null count."""
    return schema_profile(live_requests(spark, data_dir))
