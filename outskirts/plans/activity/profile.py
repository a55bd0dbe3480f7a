"""Data profiling and baseline usage patterns for the activity log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.times import WEEKDAYS
from outskirts.operators.bands import (
    SPAN,
    WEIGHT,
    Series,
    bollinger_bands,
    count_per_period,
)
from outskirts.operators.profile import (
    describe_categories,
    get_first_rows,
    schema_profile,
)
from outskirts.operators.sketches import approx_distinct, heavy_hitters
from outskirts.plans.activity.log import (
    clean_hits,
    live_activity_log,
    parse_hit_timestamps,
    with_cohorts,
)
from outskirts.scratch import checkpointed
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import read_table


def activity_log_preview(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Return the first rows of the clean log. The limit is applied before cleaning."""
    preview_columns = (
        "row_id",
        "datetime",
        "endpoint",
        "user_id",
        "cohort",
        "ip",
        "is_data_science",
    )
    first_hits = read_table(spark, data_dir, "page_hits").orderBy("row_id").limit(rows)
    cleaned = clean_hits(
        with_cohorts(first_hits, read_table(spark, data_dir, "cohorts"))
    )
    return get_first_rows(cleaned.select(*preview_columns), ["row_id"], rows)


def activity_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the clean log, and each column's type and null count."""
    return schema_profile(live_activity_log(spark, data_dir))


def describe_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clean log's columns as categoricals: non-null count, distinct count and most frequent value."""
    log = live_activity_log(spark, data_dir).drop("row_id", "datetime")
    return describe_categories(log, log.columns)


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and non-null values per weekday in alphabetical order, with the sum of user IDs as a checksum."""
    count_columns = ("endpoint", "user_id", "cohort_id", "cohort", "ip")
    weekday_counts = (
        parse_hit_timestamps(live_activity_log(spark, data_dir))
        .groupBy("weekday")
        .agg(
            F.expr("count(*) AS n_rows"),
            *(F.expr(f"count({name}) AS n_{name}") for name in count_columns),
            F.expr("coalesce(sum(cast(user_id AS decimal(38, 0))), 0) AS user_id_sum"),
        )
    )
    return get_first_rows(weekday_counts, ["weekday"], len(WEEKDAYS)).select(
        "weekday", "position", *weekday_counts.columns[1:]
    )


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits with a non-null IP for each weekday and hour present in the data."""
    parsed_hits = parse_hit_timestamps(read_table(spark, data_dir, "page_hits"))
    return parsed_hits.groupBy("weekday", "hour").agg(F.count("ip").alias("hits"))


def activity_log_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hit counts by weekday, by hour and by both, and return the summary metrics as one row."""
    weekday_hour_counts = checkpointed(
        live_activity_log(spark, data_dir)
        .groupBy("weekday", "hour")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(cohort) AS n_cohort"),
            F.expr("count(ip) AS n_ip"),
        )
    )
    hit_counts = (
        weekday_hour_counts.filter("hour IS NOT NULL")
        .groupingSets([["weekday"], ["hour"], ["weekday", "hour"]], "weekday", "hour")
        .agg(F.expr("sum(n_ip) AS hits"))
        .withColumn(
            "counted_by",
            F.expr(
                "concat_ws('_', nvl2(weekday, 'weekday', NULL), nvl2(hour, 'hour', NULL))"
            ),
        )
    )
    get_named_store(spark, output_dir, "hit_counts").publish(
        hit_counts, partition_by=["counted_by"]
    )

    user_ips = (
        read_table(spark, data_dir, "page_hits").select("user_id", "ip").distinct()
    )
    user_ip_counts = (
        user_ips.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr("count(ip) AS ips"))
    )
    summaries = [
        weekday_hour_counts.selectExpr(
            "coalesce(sum(n_rows), 0) AS hits",
            "coalesce(sum(n_rows - n_cohort), 0) AS hits_without_cohort",
            "coalesce(sum(n_rows) FILTER (WHERE hour IS NULL), 0) AS hits_without_time",
        ),
        user_ip_counts.selectExpr(
            "count(*) AS n_users", "count_if(ips > 1) AS users_with_several_ips"
        ),
        hit_counts.filter("counted_by = 'hour'").selectExpr(
            "min_by(hour, struct(-hits, hour)) AS busiest_hour",
            "max(hits) AS busiest_hour_hits",
            "min_by(hour, struct(hits, hour)) AS quietest_hour",
            "min(hits) AS quietest_hour_hits",
        ),
    ]
    subqueries = {
        f"part{index}": summary.select(F.struct("*")).scalar()
        for index, summary in enumerate(summaries)
    }
    return (
        spark.range(0, 1, 1, 1)
        .withColumns(subqueries)
        .select(*(f"{name}.*" for name in subqueries))
    )


def cohort_activity_bands(
    spark: SparkSession, data_dir: str, span: float = SPAN, weight: float = WEIGHT
) -> DataFrame:
    """Compute daily Bollinger bands of each cohort's page views to detect cohort-wide anomalies."""
    series = Series(by=["cohort_id"], period="date", value="pages")
    hits = parse_hit_timestamps(read_table(spark, data_dir, "page_hits"))
    bands = bollinger_bands(
        count_per_period(hits, series, "datetime", "endpoint"), series, span, weight
    )
    return with_cohorts(bands, read_table(spark, data_dir, "cohorts")).selectExpr(
        "cohort_id", "date", "name AS cohort", "pages", "midband", "ub", "lb", "pct_b"
    )


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hit counts with approximate distinct counts of users, IPs and endpoints."""
    return (
        parse_hit_timestamps(read_table(spark, data_dir, "page_hits"))
        .groupBy(F.expr("date(datetime) AS date"))
        .agg(
            F.count("*").alias("hits"),
            approx_distinct("user_id").alias("approx_users"),
            approx_distinct("ip").alias("approx_ips"),
            approx_distinct("endpoint").alias("approx_endpoints"),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Use sketches to find the users, IPs and endpoints that each account for at least ``share`` of hits."""
    frequent_items = heavy_hitters(
        read_table(spark, data_dir, "page_hits"), ["user_id", "ip", "endpoint"], share
    )
    return frequent_items.withColumnRenamed("approx_rows", "approx_hits")
