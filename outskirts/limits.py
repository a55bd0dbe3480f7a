"""Size thresholds at which operators switch from a direct strategy to a fully scalable one.

Both are session configs. They only select the execution strategy and never affect results.
"""

from pyspark.sql import DataFrame

BROADCAST_BYTES = "spark.outskirts.broadcastBytes"
TASK_ROWS = "spark.outskirts.taskRows"


def broadcast_bytes(df: DataFrame) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def task_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(df.sparkSession.conf.get(TASK_ROWS, "200000"))
