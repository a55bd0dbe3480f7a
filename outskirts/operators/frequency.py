"""Value frequency statistics for detecting unusual categories.

Rows are partially aggregated before the shuffle, so heavily skewed values add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.sql import quoted, text
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed, checkpoint_with_totals

# A value that occurs at most this many times is considered rare.
MAX_RARE_COUNT = 2


def group_counts(
    df: DataFrame,
    by: Sequence[str],
    count_columns: Sequence[str] = (),
    name: str = "n_rows",
    dropna: bool = False,
) -> DataFrame:
    """Count rows per group as ``name``, and non-null values in each of ``count_columns`` as ``n_<column>``."""
    if dropna:
        df = df.dropna(subset=list(by))
    non_null_counts = (
        F.count(quoted(column)).alias(f"n_{column}") for column in count_columns
    )
    return df.groupBy(*by).agg(F.count("*").alias(name), *non_null_counts)


def value_counts(
    df: DataFrame, columns: Sequence[str], name: str = "n_rows"
) -> DataFrame:
    """Count each non-null value of ``columns`` in one pass, returning ``column_name``, string ``value`` and count."""
    pairs = ", ".join(f"{text(column)}, string({quoted(column)})" for column in columns)
    values_df = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    return group_counts(values_df, ["column_name", "value"], name=name, dropna=True)


def with_share(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Add ``share``, each count as a fraction of the total."""
    counts_df, _, total = checkpoint_with_totals(counts_df, quoted(count_col))
    return counts_df.withColumn("share", F.try_divide(count_col, F.lit(total)))


def with_rank(
    counts_df: DataFrame, count_col: str, by: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Add each row's rank within its group by descending count. Ties share a rank, as in SQL ``RANK``.

    Only the distinct counts are sorted. Counts that sum to N have at most sqrt(2N) distinct values.
    """
    counts_df = checkpointed(counts_df)
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("_tied").over(preceding_window), F.lit(0)) + 1
    ranks_df = group_counts(counts_df, [*by, count_col], name="_tied").select(
        *by, count_col, rank.alias(name)
    )
    return join_lookup(counts_df, ranks_df, [*by, count_col]).select(
        *counts_df.columns, name
    )


def top_values(
    df: DataFrame, columns: Sequence[str], k: int = 10, name: str = "n_rows"
) -> DataFrame:
    """Return the ``k`` most frequent values of each column with their ``top_rank``, including ties."""
    ranked_df = with_rank(
        value_counts(df, columns, name), name, ["column_name"], "top_rank"
    )
    return ranked_df.filter(f"top_rank <= {k}").withColumn(
        "top_rank", F.expr("int(top_rank)")
    )


def count_matrix(df: DataFrame, index_col: str, pivot_col: str) -> DataFrame:
    """Build a crosstab of row counts, with one ``<pivot_col>_<value>`` column per value and null for unseen pairs.

    Spark raises an error if the number of distinct values exceeds ``spark.sql.pivotMaxValues``.
    """
    pairs_df = checkpointed(
        group_counts(df.dropna(subset=[pivot_col]), [index_col, pivot_col])
    )
    matrix_df = pairs_df.groupBy(index_col).pivot(pivot_col).sum("n_rows")
    return matrix_df.toDF(
        index_col, *(f"{pivot_col}_{value}" for value in matrix_df.columns[1:])
    )


def conditional_probabilities(
    df: DataFrame, event: str, given: str, name: str = "n_rows"
) -> DataFrame:
    """Compute the count, ``p_<event>_given_<given>``, ``p_<event>`` and ``lift`` for each observed pair."""
    pairs_df, _, n_rows = checkpoint_with_totals(
        group_counts(df, [given, event], name=name, dropna=True), name
    )
    totals_df = pairs_df
    for key, total_col in ((event, "_event"), (given, "_given")):
        totals_df = join_lookup(
            totals_df, pairs_df.groupBy(key).agg(F.sum(name).alias(total_col)), [key]
        )
    conditional = F.try_divide(name, "_given")
    marginal = F.try_divide("_event", F.lit(n_rows))
    return totals_df.select(
        *pairs_df.columns,
        conditional.alias(f"p_{event}_given_{given}"),
        marginal.alias(f"p_{event}"),
        (conditional / marginal).alias("lift"),
    )
