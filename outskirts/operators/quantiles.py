"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one buffer. This module counts duplicate values
before the shuffle and sorts a group only if its cardinality is low. High-cardinality groups are first
narrowed with histograms to small value ranges containing the target ranks, which requires extra scans but
does not shuffle their rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts import limits
from outskirts.functions.sql import double, quoted
from outskirts.operators.columnwise import unpivot_finite_values
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpoint_with_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_NUM_BUCKETS = 16_384


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
    weight: str | None = None,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Compute named quantiles of the finite values, returning one row per non-empty group and ``measure``.

    Quantile p is interpolated linearly at zero-based position ``p * (n - 1)``. ``weight`` names a column
    of frequency weights. Rows with a null in any ``by`` column are excluded.

    An initial scan selects the strategy for each group. Callers that already aggregate the columns can skip it by
    passing ``extents``, with ``n``, ``min_value``, ``max_value`` and :func:`sortable` per group and measure.
    """
    if not all(0 <= p <= 1 for p in quantiles.values()):
        raise ValueError(f"Quantiles must lie between 0 and 1: {dict(quantiles)}")
    weighted_df = df.withColumn("_weight", F.expr(quoted(weight) if weight else "1L"))
    values_df = unpivot_finite_values(weighted_df, columns, keep=[*by, "_weight"])
    if by:
        values_df = values_df.dropna(subset=list(by))

    ranks, quantile_exprs = {}, []
    for index, (name, p) in enumerate(quantiles.items()):
        position = f"{double(p)} * (n - 1)"
        lower = f"_below{index}"
        upper = f"_above{index}"
        ranks |= {lower: f"floor({position})", upper: f"ceil({position})"}
        quantile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position})) AS {quoted(name)}"
        )
    order_stats_df = order_statistics(
        values_df, [*by, "measure"], ranks, "_weight", extents
    )
    return order_stats_df.selectExpr(*map(quoted, by), "measure", *quantile_exprs)


def sortable(df: DataFrame, column: str) -> str:
    """Return a SQL aggregate that checks whether a group's cardinality is low enough to sort in one task."""
    return f"approx_count_distinct({column}, 0.2) <= {limits.task_rows(df)}"


def order_statistics(
    df: DataFrame,
    by: Sequence[str],
    ranks: Mapping[str, str],
    weight: str = "1L",
    extents: DataFrame | None = None,
) -> DataFrame:
    """Return each group's size ``n`` and the ``value`` at each named rank.

    Ranks are zero-based SQL expressions in terms of ``n``. Values must be finite doubles and keys must be non-null.
    """
    df = df.selectExpr(*map(quoted, by), "value", f"{weight} AS _weight")
    if extents is None:
        extents = df.groupBy(*by).agg(*_extent_aggregates(df))
    else:
        renames = {
            "n": "_size",
            "min_value": "_low",
            "max_value": "_high",
            "sortable": "_sortable",
        }
        extents = extents.select(*by, *renames).withColumnsRenamed(renames)
    large_groups_df, n_large_groups = checkpoint_with_totals(
        extents.filter("NOT _sortable")
    )
    if n_large_groups:
        # A row count does not bound the byte size of data-derived keys, so let the join measure those.
        max_ranges = n_large_groups * len(ranks) if list(by) == ["measure"] else None
        ranges_df = _narrow_rank_ranges(df, large_groups_df, by, ranks, max_ranges)
        df = join_lookup(df, ranges_df, by, "left", max_ranges)
        df = df.filter("_low IS NULL OR value BETWEEN _low AND _high")
    else:
        df = df.selectExpr("*", "bigint(NULL) AS n", "bigint(NULL) AS _before")

    range_window = Window.partitionBy(*by, "_before").orderBy("value")
    running_weight = F.sum("_weight").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_weight = F.sum("_weight").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank_aggregates = (
        F.expr(
            f"max(if({rank} BETWEEN _end - _weight AND _end - 1, value, NULL)) AS {quoted(name)}"
        )
        for name, rank in ranks.items()
    )
    return (
        df.groupBy(*by, "n", "_before", "value")
        .agg(F.expr("sum(_weight) AS _weight"))
        .withColumns(
            {
                "_end": running_weight + F.expr("coalesce(_before, 0)"),
                "n": F.coalesce("n", total_weight),
            }
        )
        .groupBy(*by, "n")
        .agg(*rank_aggregates)
    )


def _extent_aggregates(df: DataFrame) -> list[Column]:
    return [
        F.expr("sum(_weight) AS _size"),
        F.expr("min(value) AS _low"),
        F.expr("max(value) AS _high"),
        F.expr(f"{sortable(df, 'value')} AS _sortable"),
    ]


def _narrow_rank_ranges(
    df: DataFrame,
    large_groups_df: DataFrame,
    by: Sequence[str],
    ranks: Mapping[str, str],
    max_ranges: int | None,
) -> DataFrame:
    """Find sortable ranges ``_low`` to ``_high`` containing the ranks, with the count of values ``_before`` each."""
    # Halving avoids overflow. A separate bucket for the maximum guarantees progress on every pass.
    scaled_value = "coalesce(try_divide(value / 2 - _low / 2, _high / 2 - _low / 2), 0)"
    bucket = F.expr(
        f"if(value = _high, {_NUM_BUCKETS + 1}, floor({scaled_value} * {_NUM_BUCKETS})) AS _bucket"
    )
    bucket_offset = F.sum("_size").over(
        Window.partitionBy(*by, "_before").orderBy("_bucket")
    ) - F.col("_size")
    contains_rank = " OR ".join(
        f"{rank} BETWEEN _before AND _before + _size - 1" for rank in ranks.values()
    )

    sortable_dfs = []
    pending_df = large_groups_df.selectExpr(
        *map(quoted, by), "_size AS n", "0L AS _before", "_low", "_high"
    )
    while True:
        ranges_df, _, n_pending = checkpoint_with_totals(
            join_lookup(df, pending_df, by, at_most=max_ranges)
            .filter("value BETWEEN _low AND _high")
            .groupBy(*by, "n", "_before", bucket)
            .agg(*_extent_aggregates(df))
            .withColumn("_before", F.col("_before") + bucket_offset)
            .filter(contains_rank),
            "NOT _sortable",
        )
        sortable_dfs.append(ranges_df.filter("_sortable").select(*pending_df.columns))
        if not n_pending:
            return reduce(DataFrame.unionByName, sortable_dfs)
        pending_df = ranges_df.filter("NOT _sortable").select(*pending_df.columns)
