from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from outskirts import limits
from outskirts.frames import literal_rows
from outskirts.session import changed_settings
from outskirts.sources.tables import SCHEMAS
from tests.support import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(literal_rows, spark)


@pytest.fixture
def raw_tables(table, tmp_path):
    """Return a helper that writes rows as raw tables and returns their directory."""

    def write_tables(**rows_by_table) -> str:
        for name, rows in rows_by_table.items():
            table(rows, SCHEMAS[name]).coalesce(2).write.parquet(
                str(tmp_path / "raw" / f"{name}.parquet")
            )
        return str(tmp_path / "raw")

    return write_tables


@pytest.fixture
def checkpoints(spark, monkeypatch) -> list[DataFrame]:
    """Record the DataFrames checkpointed during the test, since their plans are truncated from a job's lineage."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    """Lower the broadcast and single-task thresholds so that small test tables exceed them."""
    with changed_settings(
        spark,
        {
            limits.BROADCAST_BYTES: 0,
            limits.TASK_ROWS: 16,
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        yield


@pytest.fixture(params=["direct", "unbounded"])
def either_method(request) -> None:
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "unbounded":
        request.getfixturevalue("tiny_limits")
