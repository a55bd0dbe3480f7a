"""Checkpoints and scratch storage for intermediate results that must survive executor loss."""

import atexit
import posixpath
import re
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder, which lasts as long as the process. A
    cluster must name one, because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or posixpath.normpath(urlparse(configured_dir).path or "/") in current_dir
    ):
        return current_dir
    if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(configured_dir or _get_temp_folder())
    return sc.getCheckpointDir()


def _get_temp_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="outskirts-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return the checkpointed DataFrame."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its shuffle files, which would otherwise remain until garbage collection."""
    checkpointed_df = checkpointed(df)
    rdd = df._jdf.queryExecution().toRdd()
    # Traverse the lineage first, because Spark only cleans dependencies that have already been resolved.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(True)
    return checkpointed_df


def checkpoint_with_totals(
    df: DataFrame, *exprs: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the checkpointed ``df``, its row count and the sum of each integer SQL expression, in one pass."""
    sum_exprs = {
        f"total{index}": f"coalesce(sum(bigint({expr})), 0)"
        for index, expr in enumerate(("1", *exprs))
    }
    observation = Observation()
    checkpointed_df = checkpointed(
        df.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in sum_exprs.items()),
        )
    )
    totals = observation.get
    return checkpointed_df, *(totals[name] for name in sum_exprs)
