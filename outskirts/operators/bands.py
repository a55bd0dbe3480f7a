"""Bollinger bands on time series of counts: periods that deviate strongly from their recent history are outliers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.frames import with_expensive_column
from outskirts.functions.sql import double, quoted
from outskirts.operators.ewm import weighted_moments

SPAN, WEIGHT = 30, 1.5


@dataclass(frozen=True)
class Grain:
    """A time granularity, as SQL templates that convert a time to a period index and an index to the period's start."""

    to_step: str
    from_step: str

    @classmethod
    def of_seconds(cls, seconds: int) -> "Grain":
        """Create a grain of fixed-length timestamp buckets, aligned to UTC."""
        return cls(
            f"floor(unix_micros({{}}) / {seconds}000000BD)",
            f"timestamp_seconds({{}} * {seconds})",
        )


DAY = Grain("unix_date(date({}))", "date_from_unix_date(int({}))")
HOUR = Grain.of_seconds(3600)
MINUTE = Grain.of_seconds(60)


@dataclass(frozen=True)
class Series:
    """The layout of a time series table: one series per ``by`` group, one ``value`` per ``period``.

    Missing periods between a series' first and last are treated as 0.
    """

    by: Sequence[str]
    period: str
    value: str
    grain: Grain = DAY


def count_per_period(
    df: DataFrame, series: Series, time_column: str, count_column: str | None = None
) -> DataFrame:
    """Count the rows, or the non-null values of ``count_column``, in each non-empty period of ``time_column``."""
    period_start = series.grain.from_step.format(
        f"bigint({series.grain.to_step.format('_time')})"
    )
    return (
        with_expensive_column(df, "_time", F.col(time_column))
        .dropna(subset=[*series.by, "_time"])
        .groupBy(*series.by, F.expr(period_start).alias(series.period))
        .agg(F.count(count_column or "*").alias(series.value))
    )


def smooth(
    df: DataFrame, series: Series, span: float = SPAN, idle_rows: bool = True
) -> DataFrame:
    """Add the exponentially weighted mean ``midband`` and ``std`` of each series up to each period.

    ``deviation`` is the value minus the mean. ``std`` is bias-corrected, and null in a series' first period.
    Missing periods always count as zeros; ``idle_rows`` controls whether they also appear in the output.
    """
    by = list(map(quoted, series.by))
    observations = df.selectExpr(
        f"struct({', '.join(by)}) AS series",
        f"bigint({series.grain.to_step.format(quoted(series.period))}) AS step",
        f"double({quoted(series.value)}) AS value",
    )
    # At daily grain, gaps span relatively few periods. At finer grains, one bad timestamp can create a gap of millions.
    return weighted_moments(
        observations, span, idle_rows, long_silences=series.grain != DAY
    ).selectExpr(
        *(f"series.{name}" for name in by),
        f"{series.grain.from_step.format('step')} AS {quoted(series.period)}",
        f"cast(value AS {df.schema[series.value].dataType.simpleString()}) AS {quoted(series.value)}",
        "value - deviation AS midband",
        "deviation",
        "std",
    )


def percent_b(weight: float) -> str:
    """Build SQL for the %B of a smoothed series: 0 at the lower band, 1 at the upper, null if the width is zero."""
    return f"(0.5D + try_divide(deviation, {double(2 * weight)} * std))"


def bollinger_bands(
    df: DataFrame,
    series: Series,
    span: float = SPAN,
    weight: float = WEIGHT,
    idle_rows: bool = True,
) -> DataFrame:
    """Compute each period's ``midband``, the bands ``ub`` and ``lb`` at ``weight`` standard deviations, and ``pct_b``."""
    if weight <= 0:
        raise ValueError(f"weight must be positive, not {weight}")
    bands = smooth(df, series, span, idle_rows).selectExpr(
        "*",
        f"midband + {double(weight)} * std AS ub",
        f"midband - {double(weight)} * std AS lb",
    )
    return with_expensive_column(bands, "pct_b", F.expr(percent_b(weight))).drop(
        "deviation", "std"
    )


def breaches(bands: DataFrame) -> DataFrame:
    """Return the periods strictly outside their bands, with ``side`` set to ``above`` or ``below``."""
    return bands.filter("pct_b > 1 OR pct_b < 0").withColumn(
        "side", F.expr("if(pct_b > 1, 'above', 'below')")
    )
