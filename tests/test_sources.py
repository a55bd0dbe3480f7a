import uuid
from datetime import UTC, date, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from outskirts.plans.activity.log import activity_log_extract
from outskirts.plans.housekeeping import current_folders, superseded_folders
from outskirts.plans.landing import land_raw_csv
from outskirts.scratch import new_scratch_path, get_shared_folder
from outskirts.session import changed_settings
from outskirts.sources.csv_files import infer_kinds, read_csv, read_csv_text
from outskirts.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from outskirts.sources.store import Store
from tests.support import assert_rows_equal, rows_of


def with_write_failure(df):
    """Return a DataFrame with the same schema that raises an error while being written."""
    return df.repartition(1).filter(
        F.raise_error(F.concat(F.lit("stopped "), F.rand().cast("string"))).isNull()
    )


def test_csv_round_trip_preserves_strings(spark, table, tmp_path):
    chars = [
        "",
        "a",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "🙂",
    ]
    strings = [
        None,
        "null",
        "NaN",
        "\\N",
        "x" * 100_000,
        *sorted({"".join(p) for p in product(chars, repeat=3)}),
    ]
    rows = [(value, row_id, value, value) for row_id, value in enumerate(strings)]
    store = Store(spark, str(tmp_path), "csv")
    store.publish(table(rows, "a string, id bigint, b string, c string"))
    assert_rows_equal(store.read(), rows)


def test_csv_round_trip_preserves_types_and_precision(spark, table, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    source = table(
        [
            (
                2**63 - 1,
                0.1 + 0.2,
                "0410",
                date(1500, 2, 28),
                timestamp,
                timestamp.replace(tzinfo=UTC),
                True,
            ),
            (
                -1,
                5e-324,
                "",
                date(9999, 12, 31),
                datetime(1, 1, 1),
                datetime(1901, 1, 1, tzinfo=UTC),
                False,
            ),
            (0, float("-inf"), None, None, None, None, None),
            (None,) * 7,
        ],
        "n bigint, x double, code string, day date, local timestamp_ntz, instant timestamp, flag boolean",
    )
    stored = Store(spark, str(tmp_path), "csv").read_or_build(lambda: source)
    assert stored.dtypes == source.dtypes
    assert rows_of(stored) == rows_of(source)


def test_read_or_build_rebuilds_after_failure_then_reuses_output(
    spark, table, tmp_path
):
    store = Store(spark, str(tmp_path), "csv")
    df = table([(1, "a")], "id int, name string")
    with pytest.raises(Exception, match="stopped"):
        store.read_or_build(lambda: with_write_failure(df))
    with pytest.raises(FileNotFoundError):
        store.read()
    assert_rows_equal(store.read_or_build(lambda: df), [(1, "a")])
    assert_rows_equal(
        store.read_or_build(lambda: pytest.fail("the source was read")), [(1, "a")]
    )


def test_publish_replaces_data_and_preserves_unrelated_files(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    store = Store(spark, str(tmp_path))
    first_version = store.publish(
        table([("x", 1), ("y", 2)], "part string, n int"), partition_by=["part"]
    )
    store.publish(table([("x", 3)], "part string, n int"), partition_by=["part"])
    assert_rows_equal(store.read(), [("x", 3)])
    assert_rows_equal(
        superseded_folders(spark, str(tmp_path)), [(store.location(first_version),)]
    )
    assert_rows_equal(
        spark.read.parquet(current_folders(spark, str(tmp_path)).first().folder),
        [(3, "x")],
    )
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(ValueError, match="label"):
        store.publish(store.read(), "../elsewhere")


@pytest.mark.parametrize("buckets", [None, 3])
def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, table, tmp_path, buckets
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "k int, v int", ["k"], snapshot_every=2, buckets=buckets
    )
    batches = [
        {1: 1, 2: 2, None: 3},
        {2: 20, 3: 30},
        {1: None, None: 4},
        {1: 5},
        {},
        {None: None, 9: None},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        previous = expected
        expected = {k: v for k, v in (expected | changes).items() if v is not None}
        rows = [(k, v, v is None) for k, v in changes.items()]
        keyed_table.merge(
            table(rows, f"k int, v int, {TOMBSTONE_COLUMN} boolean"), f"day{batch_id}"
        )
        assert_rows_equal(keyed_table.read(), expected.items())
        assert_rows_equal(keyed_table.read_previous(), previous.items())
    assert keyed_table.has_merged("day0") and not keyed_table.has_merged("day")
    active_dirs = {Path(file).parent.name for file in keyed_table.read().inputFiles()}
    superseded_dirs = {
        Path(path).name for path in keyed_table.store.superseded_folders()
    }
    assert superseded_dirs and not superseded_dirs & active_dirs


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "k int, v int", ["k"])
    keyed_table.merge(table([(1, 1), (1, 2), (2, 2)], keyed_table.schema))
    updates = table([(1, 7)], keyed_table.schema)
    with pytest.raises(Exception, match="stopped"):
        keyed_table.merge(with_write_failure(updates), "second")
    assert_rows_equal(keyed_table.read(), [(1, 1), (1, 2), (2, 2)])
    assert not keyed_table.has_merged("second")
    keyed_table.merge(updates, "second")
    assert_rows_equal(keyed_table.read(), [(1, 7), (2, 2)])


def test_csv_schema_inference_uses_all_rows_of_all_files(spark, tmp_path):
    header = ",late.float,day,bad day,none,note\n"
    (tmp_path / "a.csv").write_text(header + "0,1,2024-01-01,2024-01-01,,1\n" * 2000)
    (tmp_path / "b.csv").write_text(header + '-1,1.5E3,,2024-02-30,NaN,"a,\n""b"""\n')
    expected = [
        ("row_id", 1, "integer", 2001, 0),
        ("late.float", 2, "float", 2001, 0),
        ("day", 3, "date", 2000, 1),
        ("bad day", 4, "text", 2001, 0),
        ("none", 5, "text", 0, 2001),
        ("note", 6, "text", 2001, 0),
    ]
    assert_rows_equal(infer_kinds(read_csv_text(spark, str(tmp_path))), expected)
    typed_df = read_csv(spark, str(tmp_path)).filter("row_id = -1")
    assert_rows_equal(typed_df, [(-1, 1500.0, None, "2024-02-30", None, 'a,\n"b"')])


def test_integers_beyond_64_bits_do_not_overflow(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"fits,wide,vast\n{2**63 - 1},{10**20 - 1},{10**40}\n1,-2,3\n"
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path)), [(2**63 - 1, 10**20 - 1, 1e40), (1, -2, 3.0)]
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_files_with_reordered_headers_are_rejected(spark, tmp_path, multiline):
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text(",a,b\n0,1,2\n")
    assert_rows_equal(
        read_csv(spark, str(tmp_path), multiline=multiline).select("row_id", "b"),
        [(0, 2)] * 2,
    )
    (tmp_path / "three.csv").write_text(",b,a\n0,2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_text(spark, str(tmp_path), multiline).select("a").collect()


def test_large_csv_is_splittable_unless_it_has_multiline_fields(spark, tmp_path):
    csv_text = "n,note\n" + '1,"a, ""b"""\n2,5" nail\n' * 5000
    (tmp_path / "plain.csv").write_text(csv_text)
    (tmp_path / "broken.csv").write_text(csv_text + '3,"two\n4,lines"\n')
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        single_line_df, multiline_df = (
            read_csv(spark, str(tmp_path / name))
            for name in ("plain.csv", "broken.csv")
        )
        assert single_line_df.select(F.input_file_block_start()).distinct().count() > 10
        expected = [(1, 'a, "b"', 5000), (2, '5" nail', 5000)]
        assert_rows_equal(single_line_df.groupBy("n", "note").count(), expected)
        assert_rows_equal(
            multiline_df.groupBy("n", "note").count(),
            [*expected, (3, "two\n4,lines", 1)],
        )


def test_land_raw_csv_preserves_row_index_and_exact_ids(spark, tmp_path):
    header = ",date,time,endpoint,user_id,cohort_id,ip,slack"
    lines = [header, f"0,2024-01-01,09:00:00,/,{2**63 - 1},14.0,a,#x", "1,,,,14.7,?,,"]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    renames = {"date": "hit_date", "time": "hit_time"}
    landed = land_raw_csv(
        spark, str(tmp_path / "export.csv"), "page_hits", str(tmp_path), renames
    )
    assert_rows_equal(
        landed,
        [(0, "2024-01-01", "09:00:00", "/", 2**63 - 1, 14, "a"), (1, *[None] * 6)],
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
