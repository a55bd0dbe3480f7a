"""Streaming outlier detection for measurements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.fences import INNER, iqr_bounds, find_outliers
from outskirts.plans.measurements.profile import MEASURES
from outskirts.sources.store import Store
from outskirts.sources.tables import read_table
from outskirts.streaming.inbox import Inbox


def stream_fence_alerts(
    spark: SparkSession,
    inbox: Inbox,
    data_dir: str,
    learn_before: date,
    output_dir: str,
    k: float = INNER,
) -> DataFrame:
    """Append an alert for every incoming value outside the historical IQR bounds (Tukey fences).

    The first run computes and stores the bounds, using the rows in ``data_dir`` dated before ``learn_before``.
    """

    def compute_bounds() -> DataFrame:
        history_df = read_table(spark, data_dir, "stand_days").filter(
            F.col("sale_date") < F.lit(learn_before)
        )
        return iqr_bounds(history_df, MEASURES, k)

    job_dir = f"{output_dir}/fence_alerts"
    bounds_df = Store(spark, f"{job_dir}/fences").read_or_build(compute_bounds)
    stream_df = inbox.rows(spark, "stand_days")
    alerts_df = find_outliers(
        stream_df, MEASURES, bounds_df, keep=["row_id"], most_bounds=len(MEASURES)
    )
    return inbox.append(alerts_df.drop("k"), job_dir)
