"""Incrementally update stored per-user Bollinger bands as batches of log lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.bands import SPAN, WEIGHT, bollinger_bands
from outskirts.plans.pages.bands import (
    BANDS_SCHEMA,
    USER_BUCKETS,
    USER_DAYS,
    daily_pages,
)
from outskirts.scratch import checkpointed
from outskirts.sources.keyed_table import KeyedTable

_USER_DAY_KEY = ["user_id", "date"]
_STORED_BANDS_SCHEMA = f"{BANDS_SCHEMA}, pages_before bigint, delivery string"


def merge_band_delivery(
    spark: SparkSession,
    lines_df: DataFrame,
    batch_id: str,
    output_dir: str,
    span: float = SPAN,
    weight: float = WEIGHT,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Upsert bands for a batch of log lines and return all bands, with ``pages_before`` as the count before the latest batch.

    Earlier lines are not reread. A batch may add users, extend a series at either end or add late data to a past day.
    A ``batch_id`` that has already been merged is skipped, so reruns are idempotent. Each combination of span
    and weight has its own table, bucketed by user. The first run fixes the number of ``buckets``, and a merge
    reads only the buckets containing the batch's users.
    """
    table = KeyedTable(
        spark,
        f"{output_dir}/user_bands-{span:g}-{weight:g}",
        _STORED_BANDS_SCHEMA,
        _USER_DAY_KEY,
        buckets=buckets,
    )
    merged_batch_ids = table.deliveries()
    if batch_id not in merged_batch_ids:
        if merged_batch_ids:
            batch_counts_df = checkpointed(daily_pages(lines_df))
            updates_df = _recompute_changed_bands(
                table.read_matching(batch_counts_df), batch_counts_df, span, weight
            )
        else:
            initial_bands_df = bollinger_bands(
                daily_pages(lines_df), USER_DAYS, span, weight
            )
            updates_df = initial_bands_df.withColumn(
                "pages_before", F.expr("bigint(NULL)")
            )
        table.merge(updates_df.withColumn("delivery", F.lit(batch_id)), batch_id)
        merged_batch_ids.append(batch_id)
    pages_before = F.when(
        F.col("delivery") == merged_batch_ids[-1], F.col("pages_before")
    ).otherwise(F.col("pages"))
    return table.read().select(
        *_USER_DAY_KEY,
        "pages",
        pages_before.alias("pages_before"),
        "midband",
        "ub",
        "lb",
        "pct_b",
    )


def _recompute_changed_bands(
    existing_df: DataFrame, batch_counts_df: DataFrame, span: float, weight: float
) -> DataFrame:
    """Return recomputed bands and ``pages_before`` for the batch's users, from their first new or changed date onward."""
    daily_counts_df = checkpointed(
        existing_df.selectExpr(*_USER_DAY_KEY, "pages", "pages AS pages_before")
        .unionByName(
            batch_counts_df.select(*_USER_DAY_KEY, "pages"), allowMissingColumns=True
        )
        .groupBy(*_USER_DAY_KEY)
        .agg(
            F.expr("sum(pages) AS pages"),
            F.expr("sum(pages_before) AS pages_before"),
            F.expr("any(pages_before IS NULL) AS is_added"),
        )
    )
    first_change_expr = "least(min(date) FILTER (WHERE is_added), max(date) FILTER (WHERE pages_before IS NOT NULL) + 1)"
    first_change_df = daily_counts_df.groupBy("user_id").agg(
        F.expr(f"{first_change_expr} AS first_change")
    )
    bands_df = (
        bollinger_bands(daily_counts_df, USER_DAYS, span, weight)
        .join(first_change_df, "user_id")
        .filter("date >= first_change")
    )
    return bands_df.join(
        daily_counts_df.select(*_USER_DAY_KEY, "pages_before"), _USER_DAY_KEY, "left"
    )
