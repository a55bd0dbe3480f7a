"""Build the clean activity log from raw page hits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.frames import repartition_small_scan, with_expensive_column
from outskirts.functions.text import contains_any
from outskirts.functions.times import calendar_fields, parse_local_time
from outskirts.scratch import new_scratch_path
from outskirts.sources.keyed_table import KeyedTable
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import fetch_table, read_table

# A cohort is a data science cohort if its name contains one of these (case-sensitive).
DATA_SCIENCE_NAMES = ("Ada", "Bayes", "Curie", "Darden", "Easley", "florence")

_HIT_COLUMNS = (
    "row_id",
    "hit_date",
    "hit_time",
    "endpoint",
    "user_id",
    "cohort_id",
    "ip",
)
_STORED_LOG_SCHEMA = """
    row_id bigint, datetime timestamp_ntz, endpoint string, user_id bigint, cohort_id bigint, cohort string,
    ip string, is_data_science boolean, delivery int"""


def with_cohorts(hits: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add each hit's cohort attributes; they are null for a missing or unknown cohort."""
    return hits.join(cohorts, F.expr("cohort_id = id"), "left")


def hit_time() -> Column:
    """Return the hit timestamp, or null if the date or time cannot be parsed."""
    return parse_local_time(F.col("hit_date"), F.col("hit_time"))


def parse_hit_timestamps(hits: DataFrame) -> DataFrame:
    """Add ``datetime`` and its calendar fields, dropping hits without a valid timestamp."""
    parsed_hits = with_expensive_column(hits, "datetime", hit_time()).filter(
        "datetime IS NOT NULL"
    )
    return parsed_hits.withColumns(calendar_fields("datetime"))


def is_data_science(names: Sequence[str] = DATA_SCIENCE_NAMES) -> Column:
    """Return whether ``cohort`` is a data science cohort; false if it is null."""
    return contains_any(F.col("cohort"), names)


def clean_hits(
    extract: DataFrame, data_science_names: Sequence[str] = DATA_SCIENCE_NAMES
) -> DataFrame:
    """Transform hits with cohort attributes into rows of the clean log."""
    hits = extract.selectExpr(*_HIT_COLUMNS, "id", "name AS cohort").withColumn(
        "datetime", hit_time()
    )
    return hits.withColumns(
        {
            **calendar_fields("datetime"),
            "is_data_science": is_data_science(data_science_names),
        }
    )


def activity_log_extract(
    spark: SparkSession,
    source: str,
    cache_dir: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return all hits with their cohort attributes, cached as CSV in ``cache_dir`` on the first run.

    ``source`` is a directory of raw tables, or a ``jdbc:`` URL with connection ``properties``. Later runs read only
    the cache.
    """

    def build_extract() -> DataFrame:
        hits, cohorts = (
            fetch_table(spark, source, name, properties)
            for name in ("page_hits", "cohorts")
        )
        return with_cohorts(repartition_small_scan(hits, "row_id"), cohorts)

    return get_named_store(
        spark, cache_dir, "activity_log_extract", "csv"
    ).read_or_build(build_extract)


def clean_activity_log(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return every hit in the cached extract with its cohort name, timestamp, calendar fields and data science flag.

    The extract is rebuilt if ``cache_dir`` is omitted.
    """
    return clean_hits(
        activity_log_extract(
            spark, data_dir, cache_dir or new_scratch_path(spark, "extract")
        )
    )


def live_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean log directly from the raw tables, so that reports benefit from column pruning."""
    hits = read_table(spark, data_dir, "page_hits")
    cohorts = read_table(spark, data_dir, "cohorts")
    return clean_hits(with_cohorts(hits, cohorts))


def merge_activity_delivery(
    spark: SparkSession, hits: DataFrame, delivery: int, data_dir: str, output_dir: str
) -> DataFrame:
    """Upsert a delivery of raw hits into the stored clean log by ``row_id``, and return the updated log.

    Deliveries may overlap or be replayed. Cohorts are read from ``data_dir``.
    """
    cleaned = clean_hits(with_cohorts(hits, read_table(spark, data_dir, "cohorts")))
    log_table = KeyedTable(
        spark, f"{output_dir}/activity_log", _STORED_LOG_SCHEMA, ["row_id"]
    )
    log_table.merge(cleaned.withColumn("delivery", F.lit(delivery)), str(delivery))
    return log_table.read()
