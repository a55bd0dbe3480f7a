"""Exponentially weighted mean and standard deviation for many series or a single very long series.

Each series is partitioned into time blocks. Window sums compute the moments within each block, one summary per
block carries the preceding history forward, and runs of idle steps (steps with no row) are handled in closed
form. As a result, no task sorts more than one block of a series, and idle steps are never shuffled.

A segment of a series is summarized by a struct: its ``first`` and ``last`` step, the last ``value``, that
value's ``deviation`` from the weighted mean, and the weighted sum of ``squares`` about the mean. Tracking
the deviation rather than the mean avoids rounding error in constant segments, regardless of their magnitude.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.frames import get_max_partitions
from outskirts.functions.sql import double

_MAX_BLOCK_SIZE = 1024
# Weights within a block are scaled up by at most e to this power, well below double overflow.
_MAX_EXPONENT = 400
# Lower bound on a decayed nonzero sum of squares, so underflow cannot make a series that varied look constant.
_MIN_SUM_OF_SQUARES = 1e-300

_BLOCK_WINDOW = "PARTITION BY series, block ORDER BY step"


@dataclass(frozen=True)
class _Weights:
    """SQL builder for exponential weights that sum to 1 over an infinite history; the latest step has ``alpha``."""

    alpha: float

    @property
    def block(self) -> int:
        """The number of steps in a block."""
        return min(_MAX_BLOCK_SIZE, int(_MAX_EXPONENT / -math.log1p(-self.alpha)))

    def decay(self, steps: str) -> str:
        """Return SQL for the decay factor after ``steps`` steps."""
        return f"exp(({steps}) * {double(math.log1p(-self.alpha))})"

    def mass(self, steps: str) -> str:
        """Return SQL for the total weight of the most recent ``steps`` steps."""
        return f"(0 - expm1(({steps}) * {double(math.log1p(-self.alpha))}))"

    def decayed_sum(self, term: str) -> str:
        """Return SQL for the running sum of ``term`` within a block, with each row decayed by its age."""
        running_window = f"OVER ({_BLOCK_WINDOW} ROWS UNBOUNDED PRECEDING)"
        return f"coalesce(sum(({term}) * growth) {running_window}, 0) / growth"

    def decayed_squares(self, squares: str, steps: str) -> str:
        """Return SQL for a sum of squares decayed by ``steps`` steps. The result is 0 only if the input is 0."""
        return f"greatest({squares} * {self.decay(steps)}, sign({squares}) * {_MIN_SUM_OF_SQUARES})"

    def joined(self, old: str, new: str) -> str:
        """Return SQL that merges the nullable segment ``old``, the idle steps after it, and the segment ``new``."""
        age = f"{new}.last - {old}.last"
        length = f"{new}.last - {new}.first + 1"
        w_old = self.mass(f"{old}.last - {old}.first + 1")
        w_new = self.mass(length)
        w_idle = f"{self.decay(length)} * {self.mass(f'{new}.first - {old}.last - 1')}"
        w_all = self.mass(f"{new}.last - {old}.first + 1")
        old_mean_delta = f"({new}.value - {old}.value + {old}.deviation)"
        deviation = f"""(
            {self.decay(age)} * {w_old} * {old_mean_delta} + {w_idle} * {new}.value + {w_new} * {new}.deviation
        ) / {w_all}"""
        # Pooling the three parts adds the weighted squared difference between each pair of means.
        old_term = f"""({old}.squares + {w_old} / {w_all} * (
            {w_idle} * pow({old}.value - {old}.deviation, 2)
            + {w_new} * pow({old_mean_delta} - {new}.deviation, 2)))"""
        idle_term = (
            f"{w_idle} * {w_new} * pow({new}.value - {new}.deviation, 2) / {w_all}"
        )
        return f"""named_struct(
            'first', coalesce({old}.first, {new}.first), 'last', {new}.last, 'value', {new}.value,
            'deviation', coalesce({deviation}, {new}.deviation),
            'squares', {new}.squares + coalesce({self.decayed_squares(old_term, age)} + {idle_term}, 0))"""


def weighted_moments(
    observed_df: DataFrame, span: float, include_idle_rows: bool, long_silences: bool
) -> DataFrame:
    """Add ``deviation`` and ``std`` to a DataFrame of ``series``, integer ``step`` and ``value``.

    A value at lag ``k`` has weight ``(1 - 2 / (span + 1)) ** k``. Missing steps are treated as 0 and are
    included in the output if ``include_idle_rows`` is true. Set ``long_silences`` to distribute the rows for
    long gaps across tasks, at the cost of one extra shuffle of the observed steps.
    """
    if span < 1:
        raise ValueError(f"span must be at least 1, not {span}")
    if span == 1:
        # Only the latest step has weight, so deviation is 0 and std is undefined. Any span yields the same steps.
        steps_df = weighted_moments(observed_df, 2, include_idle_rows, long_silences)
        return steps_df.withColumns(
            {"deviation": F.lit(0.0), "std": F.expr("double(NULL)")}
        )
    weights = _Weights(2 / (span + 1))
    block_df = _accumulate_within_blocks(observed_df, weights)
    segments_df = block_df.join(
        _accumulate_across_blocks(block_df, weights), ["series", "block"], "left"
    ).selectExpr(
        "series",
        f"{weights.joined('history', 'stretch')} AS stretch",
        "coalesce(next_step, next_block_step, stretch.last + 1) AS next_step",
    )
    steps_df = segments_df.selectExpr("series", "next_step", "inline(array(stretch))")
    if include_idle_rows:
        steps_df = _with_idle_steps(steps_df, weights, long_silences)
    # Bias-corrected variance denominator, sum(w) - sum(w^2) / sum(w), in closed form.
    divisor = f"{double((2 - 2 * weights.alpha) / (2 - weights.alpha))} * {weights.mass('last - first')}"
    return steps_df.selectExpr(
        "series",
        "last AS step",
        "value",
        "deviation",
        f"sqrt(try_divide(squares, {divisor})) AS std",
    )


def _accumulate_within_blocks(observed_df: DataFrame, weights: _Weights) -> DataFrame:
    """For each row, summarize the segment from the start of its block through that row as ``stretch``."""
    alpha = double(weights.alpha)
    window = f"OVER ({_BLOCK_WINDOW})"
    # Each row pools three parts: the segment up to the previous row, the idle steps in between, and the row itself.
    squares_increment = f"""(
        w_old * w_idle * pow(value - above_old, 2) + w_old * {alpha} * pow(above_old, 2)
        + w_idle * {alpha} * pow(value, 2)) / w_all"""
    return (
        observed_df.selectExpr("*", f"floor(step / {weights.block}) AS block")
        .selectExpr(
            "*",
            f"first(step) OVER ({_BLOCK_WINDOW} ROWS UNBOUNDED PRECEDING) AS first",
            f"lag(step) {window} AS previous",
            f"lead(step) {window} AS next_step",
            f"value - lag(value) {window} AS rise",
        )
        .selectExpr(
            "*",
            f"{weights.decay('first - step')} AS growth",
            f"{weights.decay('step - previous')} * {weights.mass('previous - first + 1')} AS w_old",
            f"{weights.decay('1')} * {weights.mass('step - previous - 1')} AS w_idle",
            f"{weights.mass('step - first + 1')} AS w_all",
        )
        .selectExpr(
            "*",
            f"{weights.decayed_sum('w_old * rise + w_idle * value')} / w_all AS deviation",
        )
        .selectExpr("*", f"rise + lag(deviation) {window} AS above_old")
        .selectExpr("*", f"{weights.decayed_sum(squares_increment)} AS squares")
        .selectExpr(
            "series",
            "block",
            "next_step",
            "struct(first, step AS last, value, deviation, squares) AS stretch",
        )
    )


def _accumulate_across_blocks(block_df: DataFrame, weights: _Weights) -> DataFrame:
    """For each block, return the cumulative ``history`` before it and the first step of the next block."""
    histories = f"""aggregate(
        blocks.stretch,
        cast(array(NULL) AS array<{block_df.schema["stretch"].dataType.simpleString()}>),
        (found, new) -> array_append(found, {weights.joined("element_at(found, -1)", "new")}))"""
    block_entries = """transform(blocks.block, (block, index) -> named_struct(
        'block', block, 'history', histories[index], 'next_block_step', get(blocks, index + 1).stretch.first))"""
    return (
        block_df.filter("next_step IS NULL")
        .groupBy("series")
        .agg(F.expr("sort_array(collect_list(struct(block, stretch))) AS blocks"))
        .selectExpr("*", f"{histories} AS histories")
        .selectExpr("series", f"inline({block_entries})")
    )


def _with_idle_steps(
    segments_df: DataFrame, weights: _Weights, long_silences: bool
) -> DataFrame:
    """Fill gaps by extending each segment by 0, 1, ... idle steps, up to the next observed step."""
    weight_ratio = f"mass / {weights.mass('last + idle - first + 1')}"
    pooled_squares = (
        f"(squares + mean * mean * {weight_ratio} * {weights.mass('idle')})"
    )
    runs_df = segments_df.selectExpr(
        "*", f"explode(sequence(0L, next_step - last - 1, {_MAX_BLOCK_SIZE}L)) AS run"
    )
    if long_silences:
        runs_df = runs_df.repartition(
            get_max_partitions(runs_df), "series", "last", "run"
        )
    return (
        runs_df.selectExpr(
            "*",
            "value - deviation AS mean",
            f"{weights.mass('last - first + 1')} AS mass",
        )
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_MAX_BLOCK_SIZE}, next_step - last) - 1)) AS idle",
        )
        .selectExpr(
            "series",
            "first",
            "last + idle AS last",
            "if(idle = 0, value, 0) AS value",
            f"if(idle = 0, deviation, 0 - mean * {weight_ratio} * {weights.decay('idle')}) AS deviation",
            f"{weights.decayed_squares(pooled_squares, 'idle')} AS squares",
        )
    )
