from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from outskirts.definitions import load_sql_definition
from outskirts.llm import jobs
from outskirts.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from outskirts.sources.filesystem import Folder
from tests.llm.corpus import CLASHING_COLUMNS, DOCS_SCHEMA, with_clashing_columns
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    dirty_data_dir,
    physical_plan,
    rows_of,
)


def test_job_matches_sql_definition(spark):
    data_dir = dirty_data_dir()
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, data_dir),
        load_sql_definition("exact_duplicate_groups"),
        data_dir,
    )


def test_handles_edge_case_rows(spark, table, either_method):
    long_text = "x" * 2_000_000
    expected = [
        (1, None, 2, 2, False),
        (2, "", 2, 2, True),
        (3, long_text + "a", 3, 1, True),
        (4, long_text + "A", 4, 1, True),
        (5, "same", 5, 3, True),
        (5, "same", 5, 3, False),
        (None, "same", 5, 3, False),
        (5, "same ", 5, 1, True),
        (None, "nameless", None, 1, True),
    ]
    docs_df = with_clashing_columns(table([row[:2] for row in expected], DOCS_SCHEMA))
    assert_rows_equal(
        DigestIndex(spark).add(docs_df),
        [
            (doc_id, *result, sha256((text or "").encode()).hexdigest())
            for doc_id, text, *result in expected
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df,
        [(*row[:2], *["mine"] * len(CLASHING_COLUMNS)) for row in expected if row[-1]],
    )


def test_deduplicates_across_batches_idempotently(spark, table, tmp_path):
    def add_batch(name, rows):
        return rows_of(
            DigestIndex(spark, str(tmp_path), 4)
            .add(table(rows, DOCS_SCHEMA), name)
            .drop("text_sha256")
        )

    assert add_batch("empty", []) == []
    first_result = add_batch("first", [(1, "a"), (2, "b"), (3, "b")])
    second_result = add_batch("second", [(7, "b"), (8, "c")])
    assert second_result == [(7, 3, 1, False), (8, 8, 1, True)]
    assert add_batch("first", [(1, "a"), (2, "b"), (3, "b")]) == first_result
    with pytest.raises(ValueError, match="other documents"):
        add_batch("second", [(9, "d")])
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, str(tmp_path), 8)
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 3
    )


def test_ignores_uncommitted_batch(spark, table, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    index = DigestIndex(spark, str(tmp_path), 2)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write", fail_write)
        index.add(table([(1, "a")], DOCS_SCHEMA), "day")
    assert_rows_equal(
        index.add(table([(2, "a")], DOCS_SCHEMA), "day").select("keep_id", "kept"),
        [(2, True)],
    )


def test_index_is_sorted_and_joined_without_shuffle(spark, tmp_path, monkeypatch):
    plans, original_unseen = [], DigestIndex._unseen

    def unseen_spy(*args):
        plans.append(physical_plan(unseen_df := original_unseen(*args)))
        return unseen_df

    monkeypatch.setattr(DigestIndex, "_unseen", unseen_spy)
    for start_id in (0, 100):
        docs_df = spark.range(start_id, start_id + 200).selectExpr(
            "id AS doc_id", "id AS text"
        )
        DigestIndex(spark, str(tmp_path), 4).add(docs_df)
    assert (
        "SortMergeJoin" in plans[1]
        and "LeftAnti" in plans[1]
        and "Bucketed: true" in plans[1]
    )
    assert plans[1].count("Exchange") == 1
    files = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert (
        len(files) == 8
        and sum(map(len, files)) == 300
        and all(digests == sorted(digests) for digests in files)
    )


def test_compaction_preserves_results_and_supersedes_old_directories(
    spark, table, tmp_path
):
    index = DigestIndex(spark, str(tmp_path), 2)
    batches = {
        f"day{day}": [(100 * day + n, str(n)) for n in range(20 * day, 20 * day + 30)]
        for day in range(3)
    }

    def add_batch(name):
        return rows_of(index.add(table(batches[name], DOCS_SCHEMA), name))

    assert index.compact() == []
    results = {name: add_batch(name) for name in ("day0", "day1")}
    assert len(index.compact()) == 2
    results["day2"] = add_batch("day2")
    assert [keep_id for _, keep_id, _, kept, _ in results["day2"] if not kept] == list(
        range(140, 150)
    )
    superseded_dirs = [
        row.folder for row in jobs.compact_digest_index(spark, str(tmp_path)).collect()
    ]
    assert len(superseded_dirs) == 4 and index.compact() == superseded_dirs

    live_files = []
    for file in tmp_path.rglob("*.parquet"):
        if f"file:{file.parent}" in superseded_dirs:
            # Corrupt the superseded file so that any attempt to read it fails.
            file.write_bytes(b"no table")
        else:
            live_files.append(pq.read_table(file)["digest"].to_pylist())
    assert (
        len(live_files) == 2
        and sum(map(len, live_files)) == 70
        and all(digests == sorted(digests) for digests in live_files)
    )
    assert {name: add_batch(name) for name in batches} == results


def test_ignores_uncommitted_compaction(spark, table, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    index = DigestIndex(spark, str(tmp_path), 2)
    for row in [(1, "a"), (2, "b")]:
        index.add(table([row], DOCS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write", fail_write)
        index.compact()
    assert_rows_equal(
        index.add(table([(3, "a")], DOCS_SCHEMA)).select("keep_id", "kept"),
        [(1, False)],
    )
