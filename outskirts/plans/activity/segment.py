"""Usage patterns and time-of-day anomalies for the data science cohorts."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.functions.times import WEEKDAYS, weekday_name
from outskirts.operators.charts import box_stats
from outskirts.operators.density.dbscan import MIN_SAMPLES, RADIUS
from outskirts.operators.density.reports import scale_and_cluster
from outskirts.operators.frequency import value_counts, with_rank
from outskirts.operators.joins import join_lookup
from outskirts.operators.ordering import ordered_split
from outskirts.plans.activity.log import live_activity_log, parse_hit_timestamps
from outskirts.scratch import checkpointed, checkpoint_with_totals
from outskirts.sources.store import get_named_store

TRAIN_SHARE = 0.7


def segment_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits with a non-null IP per hour of day, for all users and for the data science cohorts."""
    return (
        parse_hit_timestamps(live_activity_log(spark, data_dir))
        .groupBy("hour")
        .agg(
            F.expr("count(ip) AS all_hits"),
            F.expr("count(ip) FILTER (WHERE is_data_science) AS segment_hits"),
        )
    )


def segment_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw ``hit_date`` values by number of data science hits."""
    counts = value_counts(
        _read_data_science_hits(spark, data_dir), ["hit_date"], "hits"
    )
    ranked = with_rank(counts, "hits", ["column_name"])
    return ranked.selectExpr("value AS hit_date", "hits", "int(rank) AS hits_rank")


def segment_hour_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the hit hour per weekday and data science cohort."""
    stats = box_stats(
        parse_hit_timestamps(_read_data_science_hits(spark, data_dir)),
        "hour",
        ["weekday", "cohort"],
    )
    return stats.withColumns(
        {name: F.expr(f"int({name})") for name in ("whisker_low", "whisker_high")}
    )


def segment_train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Split the data science hits into train and test sets in log order, and write them partitioned by split."""
    store = get_named_store(spark, output_dir, "segment_split")
    return store.read(
        store.publish(
            _split_data_science_hits(spark, data_dir, train_share),
            partition_by=["split_name"],
        )
    )


def split_timeline(
    spark: SparkSession, data_dir: str, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Count daily hits and distinct IPs in the train and test sets."""
    return (
        _split_data_science_hits(spark, data_dir, train_share)
        .filter("datetime IS NOT NULL")
        .groupBy("split_name", F.expr("date(datetime) AS date"))
        .agg(F.count("*").alias("hits"), F.count_distinct("ip").alias("distinct_ips"))
    )


def hour_rarity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Estimate the probability of each weekday and hour from the training hits, and write each test hit's surprisal.

    Add-one (Laplace) smoothing gives weekday-hour pairs unseen in training a small nonzero probability.
    """
    hits = _split_data_science_hits(spark, data_dir, train_share).filter(
        "datetime IS NOT NULL"
    )
    hits = hits.withColumns(
        {"weekday": weekday_name("datetime"), "hour": F.hour("datetime")}
    )
    weekday_hours = list(product(WEEKDAYS, range(24)))
    time_grid = literal_rows(spark, weekday_hours, "weekday string, hour int")
    counts = hits.groupBy(*time_grid.columns).agg(
        F.expr("count_if(split_name = 'train') AS train_hits"),
        F.expr("count_if(split_name = 'test') AS test_hits"),
    )
    counts, _, total = checkpoint_with_totals(
        time_grid.join(counts, time_grid.columns, "left").fillna(0), "train_hits + 1"
    )
    model = counts.selectExpr(
        "*",
        f"(train_hits + 1) / {total} AS probability",
        "-ln(probability) AS surprise",
    )

    scored = join_lookup(
        hits.filter("split_name = 'test'"),
        model,
        time_grid.columns,
        at_most=len(weekday_hours),
    )
    output_columns = (
        "row_id",
        "datetime",
        "user_id",
        "ip",
        "weekday",
        "hour",
        "surprise",
    )
    get_named_store(spark, output_dir, "scored_test_hits").publish(
        scored.select(*output_columns)
    )
    return model


def cohort_hour_density_outliers(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ("cohort_id", "hour"),
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Label each data science hit with its DBSCAN cluster; -1 marks an hour that is an outlier for its cohort."""
    hits = checkpointed(
        _read_data_science_hits(spark, data_dir).select("row_id", *features)
    )
    return (
        scale_and_cluster(
            hits, features, ["row_id"], radius, min_samples, collapse=True
        )
        .rows()
        .drop("is_core")
    )


def _read_data_science_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_activity_log(spark, data_dir).filter("is_data_science")


def _split_data_science_hits(
    spark: SparkSession, data_dir: str, train_share: float
) -> DataFrame:
    hits = _read_data_science_hits(spark, data_dir).select(
        "row_id", "datetime", "user_id", "ip"
    )
    return ordered_split(hits, ["row_id"], train_share)
