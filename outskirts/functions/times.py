"""Strict date and time parsing and calendar field extraction, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.functions.text import match_or_null

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Spark's parsers are lenient, so validate the exact format first. Year 0 is invalid.
_YEAR = r"(?!0000)\d\d\d\d"
_DATE = _YEAR + r"-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_LOG_TIME = rf"\d\d/{_MONTH}/{_YEAR}:{_TIME} ?[+-]\d\d\d\d"


def parse_date(value: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    return match_or_null(value, _DATE).try_cast("date")


def parse_local_time(date: Column, time: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date and an ``HH:mm:ss`` time as one ``timestamp_ntz``, returning null if invalid."""
    return match_or_null(F.concat(date, F.lit(" "), time), f"{_DATE} {_TIME}").try_cast(
        "timestamp_ntz"
    )


def parse_log_time(value: Column) -> Column:
    """The instant written like ``17/Jun/2024:15:23:31 -0500``, with or without the space, else null."""
    return F.try_to_timestamp(
        match_or_null(value, _LOG_TIME), F.lit("dd/MMM/yyyy:HH:mm:ss[ ]Z")
    )


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(timestamp))


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return year, month, day of month, hour and weekday name expressions for ``withColumns``."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.dayofmonth(timestamp),
        "hour": F.hour(timestamp),
        "weekday": weekday_name(timestamp),
    }


def wall_clock_seconds(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch, treating every day as 86,400 seconds."""
    days = F.unix_date(F.to_date(timestamp)).cast("bigint")
    return (
        86_400 * days
        + 3600 * F.hour(timestamp)
        + 60 * F.minute(timestamp)
        + F.second(timestamp)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
