"""Build and query per-user case files: Bollinger bands, breach days and the raw log lines for those days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.bands import SPAN, WEIGHT, breaches
from outskirts.operators.joins import join_lookup
from outskirts.plans.pages.bands import USER_BUCKETS, PageLog, user_activity_bands
from outskirts.scratch import checkpointed
from outskirts.sources.store import get_named_store

_USER_DAY_KEY = ["user_id", "date"]
_BAND_COLUMNS = [*_USER_DAY_KEY, "pages", "midband", "ub", "lb", "pct_b"]
_COLUMNS_BY_PART = {
    "bands": _BAND_COLUMNS,
    "breaches": [*_BAND_COLUMNS, "side"],
    "evidence": [*_USER_DAY_KEY, "side", "line"],
}


def user_case_files(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    span: float = SPAN,
    weight: float = WEIGHT,
    user: int | None = None,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Write case files for all users (or a single ``user``) from a log directory and return a summary per user.

    A case file contains the daily bands, the breach days and their raw log lines. An episode is a streak of consecutive
    days above the upper band. The peak is the above-band day with the most page views, with ties broken by earliest date.
    Each run atomically replaces all case files in ``output_dir``, hashed by user into ``buckets`` so a lookup reads only one.
    """
    if buckets < 1:
        raise ValueError(f"buckets must be positive, not {buckets}")
    bands_df = checkpointed(user_activity_bands(spark, log_dir, span, weight, user))
    lines_df = (
        PageLog(user, text_files=True)
        .views(spark, log_dir)
        .select(*_USER_DAY_KEY, "line")
    )
    evidence_df = join_lookup(
        lines_df, breaches(bands_df).select(*_USER_DAY_KEY, "side"), _USER_DAY_KEY
    )
    cases_df = (
        bands_df.withColumn("part", F.lit("bands"))
        .unionByName(
            breaches(bands_df).withColumn("part", F.lit("breaches")),
            allowMissingColumns=True,
        )
        .unionByName(
            evidence_df.withColumn("part", F.lit("evidence")), allowMissingColumns=True
        )
        .withColumn("bucket", _bucket(F.col("user_id"), buckets))
        .withMetadata("user_id", {"buckets": buckets})
        # Unlike repartition, rebalance splits partitions skewed by high-volume users.
        .hint("rebalance", "part", "bucket")
        .sortWithinPartitions("part", "bucket", *_USER_DAY_KEY)
    )
    store = get_named_store(spark, output_dir, "case_files")
    return _summarize_cases(
        store.read(store.publish(cases_df, partition_by=["part", "bucket"]))
    )


def stored_case_file(
    spark: SparkSession, output_dir: str, user: int, part: str = "summary"
) -> DataFrame:
    """Look up a user's stored ``summary``, ``bands``, ``breaches`` or ``evidence`` without rereading the log.

    Returns an empty DataFrame if the user has no case file.
    """
    if part != "summary" and part not in _COLUMNS_BY_PART:
        raise ValueError(
            f"part must be one of summary, {', '.join(_COLUMNS_BY_PART)}, not {part!r}"
        )
    cases_df = get_named_store(spark, output_dir, "case_files").read()
    user_id = F.lit(user).cast("bigint")
    buckets = cases_df.schema["user_id"].metadata["buckets"]
    user_case_df = cases_df.filter(
        (F.col("bucket") == _bucket(user_id, buckets)) & (F.col("user_id") == user_id)
    )
    return (
        _summarize_cases(user_case_df)
        if part == "summary"
        else user_case_df.filter(F.col("part") == part).select(*_COLUMNS_BY_PART[part])
    )


def _bucket(user_id: Column, buckets: int) -> Column:
    return F.pmod(F.hash(user_id), F.lit(buckets))


def _summarize_cases(cases_df: DataFrame) -> DataFrame:
    is_above, is_below = (
        f"part = 'breaches' AND side = '{side}'" for side in ("above", "below")
    )
    totals_df = cases_df.groupBy("user_id").agg(
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr("sum(if(part = 'bands', pages, 0)) AS total_pages"),
        F.expr(f"count_if({is_above}) AS days_above"),
        F.expr(f"count_if({is_below}) AS days_below"),
        F.expr("count_if(part = 'evidence') AS evidence_lines"),
    )
    # Gaps and islands: date minus row number is constant over consecutive days. Each window has at most one row per day.
    episodes_df = (
        cases_df.filter(is_above)
        .withColumn(
            "episode",
            F.expr(
                "unix_date(date) - row_number() OVER (PARTITION BY user_id ORDER BY date)"
            ),
        )
        .groupBy("user_id", "episode")
        .agg(F.expr("count(*) AS days"), F.expr("min(struct(-pages, date)) AS peak"))
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS episodes"),
            F.expr("max(days) AS longest"),
            F.expr("min(peak).date AS peak_date"),
        )
    )
    return totals_df.join(episodes_df, "user_id", "left").selectExpr(
        *totals_df.columns[:-1],
        "coalesce(episodes, 0) AS episodes",
        "coalesce(longest, 0) AS longest_episode",
        "peak_date",
        "evidence_lines",
    )
