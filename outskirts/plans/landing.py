"""Ingest raw tables into ``data_dir`` for downstream jobs.

Ingestion fails if the table already exists, leaving it unchanged. Values that cannot be cast to the schema become null.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from outskirts.sources.csv_files import read_csv_text
from outskirts.sources.jdbc import Database
from outskirts.sources.tables import conform_to_schema, read_table, table_path


def land_raw_table(
    spark: SparkSession,
    database: Database,
    name: str,
    data_dir: str,
    query: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Ingest the raw table ``name`` from a database over JDBC.

    Pass a ``query`` to read from instead when the source table or column names differ. The read is
    range-partitioned on the integer column ``key``.
    """
    source_df = (
        database.read_query(spark, query, key)
        if query
        else database.read_table(spark, name, key)
    )
    return _write_raw_table(source_df, name, data_dir)


def land_raw_csv(
    spark: SparkSession,
    path: str,
    name: str,
    data_dir: str,
    renames: Mapping[str, str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Ingest the raw table ``name`` from a CSV export. An unnamed first column is read as ``row_id``.

    ``renames`` maps source column names to target column names. Columns not in the table schema are ignored.
    """
    return _write_raw_table(
        read_csv_text(spark, path, multiline).withColumnsRenamed(dict(renames or {})),
        name,
        data_dir,
    )


def land_raw_log(
    spark: SparkSession, log_dir: str, name: str, data_dir: str
) -> DataFrame:
    """Ingest a directory of text log files into the raw table ``name``, assigning each line a unique ID."""
    lines_df = spark.read.text(log_dir).selectExpr(
        "monotonically_increasing_id() AS line_id", "value AS line"
    )
    return _write_raw_table(lines_df, name, data_dir)


def _write_raw_table(df: DataFrame, name: str, data_dir: str) -> DataFrame:
    conform_to_schema(df, name).write.parquet(table_path(data_dir, name))
    return read_table(df.sparkSession, data_dir, name)
