"""Score rows by the rarity of their values, treating each field independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.frames import unique_column_name
from outskirts.functions.sql import quoted, text
from outskirts.operators.frequency import MAX_RARE_COUNT
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed, checkpoint_with_totals


def rarity_scores(
    df: DataFrame, fields: Sequence[str], rare_at_most: int = MAX_RARE_COUNT
) -> DataFrame:
    """Add ``surprise``, ``rarest_field``, ``rarest_count`` and ``is_rare`` to every row.

    A row's count for a field is the number of rows with the same value, treating null as a value. ``surprise`` is the
    sum of ``ln(rows / count)`` over the fields. Ties for the rarest field go to the first. ``df`` is evaluated once.
    """
    if not fields or len(set(fields)) < len(fields):
        raise ValueError(f"Name at least one field, and each only once: {list(fields)}")
    rows_df, n_rows = checkpoint_with_totals(df)
    join_key, flags_col, count_col = (
        unique_column_name(base_name, df)
        for base_name in ("_key", "_counted", "_count")
    )
    columns = list(map(quoted, fields))
    grouping_flags = F.array(*(F.grouping(column) == 0 for column in columns))
    counts_df = checkpointed(
        rows_df.groupingSets([[column] for column in columns], *columns).agg(
            grouping_flags.alias(flags_col), F.count("*").alias(count_col)
        )
    )
    count_names = [
        unique_column_name(f"_count{index}", df) for index in range(len(fields))
    ]
    for index, (column, name) in enumerate(zip(columns, count_names)):
        # Wrap the join key in a struct to make the join null-safe.
        value = F.struct(F.col(column).alias("value"))
        lookup_df = counts_df.filter(F.col(flags_col)[index]).select(
            value.alias(join_key), F.col(count_col).alias(name)
        )
        rows_df = join_lookup(
            rows_df.withColumn(join_key, value),
            lookup_df,
            [join_key],
            reused=name != count_names[-1],
        ).drop(join_key)

    min_count = f"least({n_rows}L, {', '.join(count_names)})"
    when_clauses = " ".join(
        f"WHEN {name} THEN {text(field)}" for name, field in zip(count_names, fields)
    )
    return rows_df.selectExpr(
        *map(quoted, df.columns),
        " + ".join(f"ln({n_rows}D / {name})" for name in count_names) + " AS surprise",
        f"CASE {min_count} {when_clauses} END AS rarest_field",
        f"{min_count} AS rarest_count",
        f"{min_count} <= {rare_at_most} AS is_rare",
    )
