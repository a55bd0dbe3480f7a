"""Lookup joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from outskirts import limits
from outskirts.frames import unique_column_name
from outskirts.functions.sql import quoted
from outskirts.scratch import checkpointed, checkpoint_with_totals

_NUMERIC_ROW_BYTES = 256
_SAMPLES_PER_TASK = 1000
_MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
    reused: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` with an inner, left, semi or anti join.

    The lookup is broadcast if its measured size is within the limit, which avoids shuffling ``df``. Otherwise
    both sides are shuffled, and each hot key is salted in proportion to its row count.

    ``at_most`` is a guaranteed upper bound on the row count of a numeric lookup. If it is low enough, the size
    check is skipped and the join stays lazy. Set ``reused`` to checkpoint the result of a shuffle join, so that
    each use does not repeat the shuffle.
    """
    join_keys = list(join_keys)
    broadcast_limit = limits.broadcast_bytes(df)
    if at_most is None or at_most * _NUMERIC_ROW_BYTES > broadcast_limit:
        row_bytes = " + ".join(
            _size_in_bytes_sql(quoted(field.name), field.dataType)
            for field in lookup_df.schema
        )
        lookup_df, _, lookup_bytes = checkpoint_with_totals(lookup_df, row_bytes)
        if lookup_bytes > broadcast_limit and df.isStreaming:
            # A stream's hot keys cannot be known in advance.
            return df.join(lookup_df, join_keys, how)
        if lookup_bytes > broadcast_limit:
            joined_df = _salted_join(df, lookup_df, join_keys, how)
            return checkpointed(joined_df) if reused else joined_df
    return df.join(F.broadcast(lookup_df), join_keys, how)


def with_statistics(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``stats_df`` to each row, matching on the ``by`` keys.

    Without ``by``, ``stats_df`` must be a single-row global aggregate. It is evaluated eagerly and added as literals.
    """
    if by:
        return join_lookup(df, stats_df, by, "left")
    (stats_row,) = stats_df.take(2)
    fields = zip(stats_df.schema, stats_row)
    return df.withColumns(
        {field.name: F.lit(value).cast(field.dataType) for field, value in fields}
    )


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size = _size_in_bytes_sql("item", data_type.elementType)
        return (
            f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {item_size}), 8)"
        )
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_in_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    return "8L"


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    salt_col, n_salts_col = (
        unique_column_name(name, df, lookup_df) for name in ("_salt", "_salts")
    )
    # Sampling only determines the number of salts per key; every row is still joined. A key excluded by
    # the hot key limit accounts for less than 0.01% of the rows.
    task_rows = limits.task_rows(df)
    fraction = min(1.0, _SAMPLES_PER_TASK / task_rows)
    hot_keys_df = checkpointed(
        df.select(*join_keys)
        .sample(fraction, seed=0)
        .groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / (fraction * task_rows)).alias(n_salts_col))
        .filter(f"{n_salts_col} > 1")
        .orderBy(F.desc(n_salts_col))
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(side_df: DataFrame, expr: str) -> DataFrame:
        return (
            side_df.join(F.broadcast(hot_keys_df), join_keys, "left")
            .withColumn(salt_col, F.expr(expr))
            .drop(n_salts_col)
        )

    # The row hash distributes a key concentrated in one partition, and the partition ID distributes duplicate
    # rows. Unlike a random salt, both are deterministic across task retries.
    hash_columns = ", ".join(
        quoted(field.name) for field in df.schema if _is_hashable(field.dataType)
    )
    salted_df = add_salt(
        df,
        f"if({n_salts_col} IS NULL, 0, pmod(bigint(hash({hash_columns})) + spark_partition_id(), {n_salts_col}))",
    )
    replicated_df = add_salt(
        lookup_df, f"explode(sequence(0L, coalesce({n_salts_col}, 1) - 1))"
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, salt_col], how
    ).drop(salt_col)
