"""Order-dependent operations that avoid sorting a whole table or large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts import limits
from outskirts.functions.sql import quoted, text
from outskirts.scratch import checkpointed

# monotonically_increasing_id() is the partition ID times this value, plus the row index within the partition.
_IDS_PER_PARTITION = 2**33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add ``position``, a 1-based row number ordered by a unique key. Also return the row count.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using per-partition counts.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumn("_serial", F.monotonically_increasing_id())
    )
    partition_id = f"int(_serial DIV {_IDS_PER_PARTITION})"
    sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = f"array({', '.join(f'{value}L' for value in offsets)})[{partition_id}]"
    position = F.expr(f"{offset} + _serial % {_IDS_PER_PARTITION} + 1")
    return sorted_df.withColumn("position", position).drop("_serial"), offsets[-1]


def ordered_split(
    df: DataFrame, order_by: Sequence[str], train_share: float = 0.7
) -> DataFrame:
    """Add ``position`` and ``split_name``: ``train`` for the first rows and ``test`` for the rest.

    The training set size is ``train_share`` times the row count, rounded half to even.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    numbered_df, n_rows = with_global_row_number(df, order_by)
    split_name = F.expr(
        f"if(position <= {round(train_share * n_rows)}, 'train', 'test')"
    )
    return numbered_df.withColumn("split_name", split_name)


def concat_pieces(
    df: DataFrame,
    column: str,
    row_id: str,
    by: Sequence[str],
    ids_per_chunk: int,
    separator: str = "",
) -> DataFrame:
    """Concatenate each group's non-null strings into bounded chunks, ordered by a unique integer ID.

    Returns ``by``, ``first_id``, ``n_values`` and ``text``. Each chunk covers a range of ``ids_per_chunk``
    consecutive IDs, so it stays small regardless of group size.
    """
    value_col, id_col = quoted(column), quoted(row_id)
    entries = f"sort_array(collect_list(if({value_col} IS NULL, NULL, struct({id_col}, {value_col} AS text))))"
    return (
        df.groupBy(*by, F.expr(f"{id_col} DIV {ids_per_chunk} AS _piece"))
        .agg(
            F.expr(f"min({id_col}) AS first_id"),
            F.expr(f"count({value_col}) AS n_values"),
            F.expr(f"array_join({entries}.text, {text(separator)}) AS text"),
        )
        .drop("_piece")
    )


def concat_in_order(
    df: DataFrame, column: str, row_id: str, by: Sequence[str], separator: str = ""
) -> DataFrame:
    """Concatenate each group's strings in ``row_id`` order, returning ``by``, ``n_values`` and ``text``.

    Chunks are sorted and concatenated in parallel, then merged per group. Spark limits a single value
    to 2 GB; for longer strings, use the chunks from :func:`concat_pieces` directly.
    """
    chunks_df = concat_pieces(df, column, row_id, by, limits.task_rows(df), separator)
    entries = "sort_array(collect_list(if(n_values = 0, NULL, struct(first_id, text))))"
    return chunks_df.groupBy(*by).agg(
        F.expr("sum(n_values) AS n_values"),
        F.expr(f"array_join({entries}.text, {text(separator)}) AS text"),
    )
