"""Detect anomalous users by IP address, cohort membership or behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.density.dbscan import MIN_SAMPLES, RADIUS
from outskirts.operators.density.reports import scale_and_cluster
from outskirts.operators.frequency import MAX_RARE_COUNT, group_counts
from outskirts.operators.ordering import concat_in_order, concat_pieces
from outskirts.plans.activity.log import (
    hit_time,
    live_activity_log,
    parse_hit_timestamps,
)
from outskirts.scratch import checkpointed
from outskirts.sources.tables import read_table


def user_ip_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct IP count and the share of their hits not from their most frequent IP."""
    return (
        group_counts(
            read_table(spark, data_dir, "page_hits"), ["user_id", "ip"], dropna=True
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(n_rows) AS hits"),
            F.expr("count(*) AS distinct_ips"),
            F.expr(f"count_if(n_rows <= {MAX_RARE_COUNT}) AS rare_ips"),
            F.expr("max(n_rows) AS top_ip_hits"),
        )
        .withColumn("away_share", F.expr("(hits - top_ip_hits) / hits"))
    )


def user_day_ip_trail(
    spark: SparkSession, data_dir: str, separator: str = ""
) -> DataFrame:
    """Concatenate the IPs for each user and date in log order."""
    group_keys = ["user_id", "hit_date"]
    hits = read_table(spark, data_dir, "page_hits").dropna(subset=group_keys)
    return concat_in_order(
        hits, "ip", "row_id", group_keys, separator
    ).withColumnRenamed("text", "ip_trail")


def weekday_ip_trail(
    spark: SparkSession,
    data_dir: str,
    ids_per_piece: int = 100_000,
    separator: str = "",
) -> DataFrame:
    """Concatenate each weekday's IPs in log order, in chunks to be read by ascending ``first_id``.

    Each weekday covers about a seventh of the log, which is too large for a single value.
    """
    hits = parse_hit_timestamps(read_table(spark, data_dir, "page_hits"))
    chunks = concat_pieces(hits, "ip", "row_id", ["weekday"], ids_per_piece, separator)
    return chunks.withColumnRenamed("text", "ip_trail")


def cohortless_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have hits with a null or unknown cohort. They may be staff or intruders."""
    return (
        live_activity_log(spark, data_dir)
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("count(*) - count(cohort_id) AS null_cohort_hits"),
            F.expr("count(cohort_id) - count(id) AS unknown_cohort_hits"),
            F.expr("count(id) = 0 AS never_in_cohort"),
        )
        .filter("null_cohort_hits + unknown_cohort_hits > 0")
    )


def user_density_outliers(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Cluster users by active days, distinct endpoints and distinct IPs; label -1 marks an outlier."""
    user_features = checkpointed(
        read_table(spark, data_dir, "page_hits")
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count_distinct(hit_time().cast("date")).alias("active_days"),
            F.count_distinct("endpoint").alias("distinct_endpoints"),
            F.count_distinct("ip").alias("distinct_ips"),
        )
    )
    clustering = scale_and_cluster(
        user_features, user_features.columns[1:], ["user_id"], radius, min_samples
    )
    return clustering.rows().select(*user_features.columns, "label")
