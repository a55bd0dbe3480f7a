"""Small helpers for building DataFrames that run efficiently."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts import limits


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from local rows. They are embedded in the query plan, so no Python worker is started."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate it only once per row, however many filters reference it.

    Predicate pushdown inlines a projected column's expression into every filter that uses it. Filters on a
    generator's output are not pushed below the generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan with very few splits, ahead of per-row work that costs far more than the shuffle.

    Without a key to hash, Spark has to sort the rows first to keep round-robin partitioning deterministic on retry.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Counting partitions triggers any shuffle in the plan, so rule out large inputs by file count first.
    is_small = len(df.inputFiles()) < cores and 2 * df.rdd.getNumPartitions() <= cores
    return df.repartition(cores, *unique_key) if is_small else df


def get_max_partitions(df: DataFrame) -> int:
    """Return the maximum useful number of partitions for a stage."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_fanout(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a checkpointed DataFrame ahead of a join that expands it to ``n_rows`` rows.

    Spark sizes tasks by their input, so a small table with a large fan-out would otherwise run in a single task.
    """
    n_partitions = min(math.ceil(n_rows / limits.task_rows(df)), get_max_partitions(df))
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_partitions > df.rdd.getNumPartitions()
        else df
    )
