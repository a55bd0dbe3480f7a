"""Test helpers for creating Spark sessions and comparing results with expected rows or DuckDB queries."""

import math
import os
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from outskirts.session import build_session


def local_session(base_dir: Path) -> SparkSession:
    """Create a local session in a time zone with DST and a half-hour offset, which must not affect any result."""
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.log.level": "ERROR",
    }
    return build_session("tests", conf)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_sizes(*executed_dfs: DataFrame) -> list[float]:
    """Return the uncompressed size in bytes of each shuffle in the already executed DataFrames."""
    explain = executed_dfs[0].sparkSession._jvm.PythonSQLUtils.explainString
    plans = "".join(
        explain(df._jdf.queryExecution(), "formatted") for df in executed_dfs
    )
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)", plans
    )
    return [
        float(size) * 1024 ** ("B", "KiB", "MiB").index(unit) for size, unit in sizes
    ]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def dirty_data_dir() -> str:
    """Return the path of the dataset with extra nulls and duplicates, falling back to the standard one of that size."""
    return data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.01")


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = _strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], absolute: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = _sort_rows(map(tuple, expected))
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            _is_close(a, b, absolute) for a, b in zip(left, right)
        ), (left, right)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual_table = _strip_timezones(actual.toArrow())
    expected_table = run_sql(sql, folder)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows_equal(actual_table, rows_of(expected_table))


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = (
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    )
    return table.cast(pa.schema(fields))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            (value is None, str(type(value)), value)
            for value in row
            if not isinstance(value, float)
        ]
        rounded = [
            float(f"{value:.8g}") if value == value else -math.inf
            for value in row
            if isinstance(value, float)
        ]
        return exact, rounded

    return sorted(rows, key=sort_key)


def _is_close(a: object, b: object, absolute: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=absolute) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
