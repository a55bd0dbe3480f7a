"""Sessionization of events by inactivity gap.

A window over the raw events would sort a hot key's entire history in one task. Instead, events are grouped into time
buckets no longer than the gap, so a session can only start at a bucket's first event. The window then processes one row
per non-empty bucket, so its size is bounded by the time range regardless of event volume. This requires a join back to
the events, which can be skipped for keys known to have few events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.frames import unique_column_name
from outskirts.functions.times import wall_clock_seconds
from outskirts.operators.joins import join_lookup


def with_sessions(
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    gap_seconds: int,
    session_col: str,
    sortable: bool = False,
) -> DataFrame:
    """Add a 1-based session number per ``by`` group. A gap longer than ``gap_seconds`` starts a new session.

    ``time_col`` is a timestamp without time zone, compared in whole seconds. Events with a null timestamp or key are
    dropped. Set ``sortable`` if every group is small enough to sort in one task: the events are then shuffled once and
    stay partitioned by group.
    """
    if gap_seconds < 0:
        raise ValueError(f"gap_seconds must not be negative: {gap_seconds}")
    events, seconds = events.dropna(subset=[*by, time_col]), wall_clock_seconds(
        time_col
    )
    if sortable:
        prev_time_col = unique_column_name("_previous", events)
        window = Window.partitionBy(*by).orderBy(time_col)
        is_new_session = seconds - wall_clock_seconds(prev_time_col) > gap_seconds
        lagged_events = events.withColumn(prev_time_col, F.lag(time_col).over(window))
        return lagged_events.withColumn(
            session_col, 1 + F.count_if(is_new_session).over(window)
        ).drop(prev_time_col)

    bucket_col, first_col, last_col = (
        unique_column_name(base_name, events)
        for base_name in ("_slot", "_first", "_last")
    )
    bucketed_events = events.withColumn(
        bucket_col, F.floor(seconds / max(gap_seconds, 1))
    )
    buckets = bucketed_events.groupBy(*by, bucket_col).agg(
        F.min(seconds).alias(first_col), F.max(seconds).alias(last_col)
    )
    window = Window.partitionBy(*by).orderBy(bucket_col)
    is_new_session = F.col(first_col) - F.lag(last_col).over(window) > gap_seconds
    bucket_sessions = buckets.select(
        *by,
        bucket_col,
        (1 + F.count_if(is_new_session).over(window)).alias(session_col),
    )
    return join_lookup(bucketed_events, bucket_sessions, [*by, bucket_col]).drop(
        bucket_col
    )
