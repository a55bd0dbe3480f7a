"""Column expressions for cleaning and matching text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_or_null(value: Column, pattern: str) -> Column:
    """Return the value if it fully matches the regular expression, otherwise null."""
    return F.when(value.rlike(rf"\A(?:{pattern})\z"), value)


def contains_any(value: Column, substrings: Iterable[str]) -> Column:
    """Return whether the value contains any of the substrings (case-sensitive). Null input returns false."""
    has_match = reduce(
        or_, (value.contains(substring) for substring in substrings), F.lit(False)
    )
    return F.coalesce(has_match, F.lit(False))


def parse_id(value: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for anything else."""
    return match_or_null(value, "[0-9]{1,18}").try_cast("bigint")


def strip_quotes(value: Column | str) -> Column:
    """Remove all double quotes."""
    return F.replace(value, F.lit('"'))


def strip_brackets(value: Column | str) -> Column:
    """Remove all square brackets."""
    return F.translate(value, "[]", "")


def strip_page_number(request: Column | str) -> Column:
    """Remove each ``?page=<digits>`` so that all pages of a listing count as the same request."""
    return F.regexp_replace(request, r"\?page=[0-9]+", "")
