import random

import pytest
from pyspark.sql import functions as F

from outskirts import limits
from outskirts.operators.joins import join_lookup
from outskirts.operators.ordering import (
    concat_in_order,
    concat_pieces,
    ordered_split,
    with_global_row_number,
)
from outskirts.session import changed_settings
from tests.support import assert_rows_equal, physical_plan, rows_of

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_builtin_join(table, either_method, how):
    df = table(
        [("hot", 0)] * 200 + [("cold", 1), ("unknown", 2), *[(None, 3)] * 50],
        "k string, v int",
    )
    lookup = table(
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)],
        "k string, w int",
    )
    assert_rows_equal(
        join_lookup(df, lookup, ["k"], how), rows_of(df.join(lookup, "k", how))
    )


def test_duplicate_rows_are_salted_across_partitions(spark):
    df = spark.range(0, 6400, 1, 32).selectExpr("if(id % 2 = 0, 0, id) AS k")
    with changed_settings(
        spark, {limits.BROADCAST_BYTES: 0, limits.TASK_ROWS: 100, **NO_COALESCING}
    ):
        joined = join_lookup(df, spark.range(6400).toDF("k"), ["k"])
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 1600


def test_hot_key_in_single_partition_is_salted_across_partitions(spark):
    df = spark.range(6400).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "id AS _salt", "map(1, 2) AS extra"
    )
    with changed_settings(
        spark, {limits.BROADCAST_BYTES: 0, limits.TASK_ROWS: 100, **NO_COALESCING}
    ):
        joined = join_lookup(df.repartition("k"), spark.range(6400).toDF("k"), ["k"])
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        joined.columns == df.columns
        and sum(partition_sizes) == 6400
        and max(partition_sizes) < 1600
    )


def test_reused_join_is_shuffled_once(spark, tiny_limits):
    joined = join_lookup(
        spark.range(10).toDF("k"), spark.range(5).toDF("k"), ["k"], reused=True
    )
    assert joined.count() == 5 and "Exchange" not in physical_plan(joined)


def test_join_strategy_depends_on_lookup_size_in_bytes(spark, table):
    df = spark.range(10).toDF("k")
    with changed_settings(spark, {limits.BROADCAST_BYTES: 1000}):
        for note, join_strategy in (
            ("short", "BroadcastHashJoin"),
            ("x" * 1000, "SortMergeJoin"),
        ):
            lookup = table(
                [(1, [{"note": note}])], "k bigint, notes array<struct<note: string>>"
            )
            assert (
                join_strategy
                in physical_plan(join_lookup(df, lookup, ["k"])).splitlines()[2]
            )


def test_global_row_numbers_are_consecutive_across_partitions(spark, table):
    keys = sorted(random.Random(0).sample(range(-(2**61), 2**61), 500))
    with changed_settings(spark, NO_COALESCING):
        numbered, row_count = with_global_row_number(
            table(zip(keys), "k bigint").repartition(5), ["k"]
        )
    assert numbered.rdd.getNumPartitions() > 1 and row_count == 500
    assert_rows_equal(numbered, zip(keys, range(1, 501)))


@pytest.mark.parametrize(("n", "train"), [(0, 0), (1, 1), (15, 10), (45, 31)])
def test_ordered_split_rounds_half_to_even(spark, n, train):
    expected = [(3 * i, i + 1, "train" if i < train else "test") for i in range(n)]
    assert_rows_equal(ordered_split(spark.range(0, 3 * n, 3), ["id"]), expected)


def test_concat_preserves_order_across_chunks(table, either_method):
    values = {
        i: None if 20 < i < 70 else "" if i % 9 == 0 else f"v{i}"
        for i in range(-50, 100)
    }
    df = table(
        [("a", *item) for item in values.items()] + [("b", 500, None)],
        "g string, id bigint, v string",
    )
    non_null_values = [value for value in values.values() if value is not None]
    result = concat_in_order(df.repartition(4), "v", "id", ["g"], separator=",")
    assert_rows_equal(
        result, [("a", len(non_null_values), ",".join(non_null_values)), ("b", 0, "")]
    )


def test_chunks_respect_size_limit_and_reassemble_in_order(spark):
    df = spark.range(95).selectExpr("id", "'all' AS g", "string(id) AS v")
    chunks = rows_of(concat_pieces(df, "v", "id", ["g"], 10))
    assert max(n_values for _, _, n_values, _ in chunks) == 10
    assert "".join(chunk[-1] for chunk in chunks) == "".join(map(str, range(95)))
