"""Response size distributions and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.charts import kernel_density
from outskirts.operators.fences import OUTER, iqr_outliers
from outskirts.operators.profile import describe_numbers
from outskirts.operators.sketches import approx_quartiles
from outskirts.plans.web.requests import BYTES_PER_MB, live_requests
from outskirts.scratch import checkpointed


def describe_response_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of response size, in bytes and MB."""
    byte_stats = describe_numbers(
        _checkpoint_sized_requests(spark, data_dir, "size"), ["size"]
    ).drop("measure")
    scaled_exprs = (
        f"{name} / unit AS {name}" for name in byte_stats.columns if name != "n"
    )
    units_expr = f"stack(2, 'size', 1, 'size_mb', {BYTES_PER_MB}) AS (measure, unit)"
    return byte_stats.selectExpr("*", units_expr).selectExpr(
        "measure", "n", *scaled_exprs
    )


def ip_size_density(
    spark: SparkSession, data_dir: str, num_points: int = 100
) -> DataFrame:
    """Return a kernel density estimate of response size per IP address, suitable for a violin plot."""
    density = kernel_density(
        _checkpoint_sized_requests(spark, data_dir, "ip", "size"),
        "size",
        ["ip"],
        num_points,
    )
    return density.withColumnRenamed("point", "size_point")


def response_size_outliers(
    spark: SparkSession, data_dir: str, k: float = OUTER
) -> DataFrame:
    """Return responses whose size is an IQR outlier for their request and status."""
    requests = _checkpoint_sized_requests(
        spark, data_dir, "timestamp", "ip", "request_method", "status", "size"
    )
    outliers = iqr_outliers(
        requests,
        ["size"],
        k,
        keep=["timestamp", "ip", "size"],
        by=["request_method", "status"],
    )
    return outliers.select(*requests.columns, "lower_bound", "upper_bound", "side")


def approx_size_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute approximate response size quartiles per IP address in one pass, regardless of data skew."""
    quartiles = (
        F.expr(f"{sql} AS {name}")
        for name, sql in approx_quartiles("size", rank_error).items()
    )
    return (
        live_requests(spark, data_dir)
        .filter("size IS NOT NULL")
        .groupBy("ip")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(size) AS min_size"),
            *quartiles,
            F.expr("max(size) AS max_size"),
        )
    )


def _checkpoint_sized_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return checkpointed(
        live_requests(spark, data_dir).filter("size IS NOT NULL").select(*columns)
    )
