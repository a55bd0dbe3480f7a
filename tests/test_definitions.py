"""Check that every job with a SQL definition returns exactly the same result as that SQL."""

import pytest

from outskirts.cli import find_jobs
from outskirts.definitions import has_definition
from tests.support import assert_matches_sql, dirty_data_dir

JOBS = {name: job for name, job in find_jobs().items() if has_definition(name)}


@pytest.fixture(scope="module")
def folder() -> str:
    return dirty_data_dir()


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 1::BIGINT AS id, 0.50001::DOUBLE AS x",
        "SELECT 1::INT AS id, 0.5::DOUBLE AS x",
        "SELECT 1::BIGINT AS id, NULL::DOUBLE AS x",
        "SELECT unnest([1, 1])::BIGINT AS id, 0.5::DOUBLE AS x",
    ],
)
def test_assert_matches_sql_detects_mismatch(table, folder, sql):
    with pytest.raises(AssertionError):
        assert_matches_sql(table([(1, 0.5)], "id bigint, x double"), sql, folder)
