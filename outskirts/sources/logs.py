"""Parse text log lines into typed rows.

The parsers are plain projections of a ``line`` column, so they support both batch and streaming DataFrames
and never fail on malformed lines. Input columns are preserved.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.frames import repartition_small_scan, with_expensive_column
from outskirts.functions.text import parse_id
from outskirts.functions.times import parse_date, parse_log_time
from outskirts.sources.tables import read_table

# Combined Log Format: IP address, two unused fields, [time], "request", status, size, "referrer", "user agent".
_ACCESS_LINE_PATTERN = (
    r'(?s)\A([^ ]++) [^ ]++ [^ ]++ \[([^\[\]]*+)\] "([^"]*+)" ([0-9]{3}) ([0-9]{1,18}|-)'
    r' "([^"]*+)" "([^"]*+)"(?: .*)?\z'
)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file or directory, compressed or not."""
    return repartition_small_scan(spark.read.text(path).toDF("line"))


def read_line_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with ``line_id`` and ``line`` columns."""
    return repartition_small_scan(read_table(spark, data_dir, table_name), "line_id")


def parse_page_log(lines: DataFrame) -> DataFrame:
    """Parse ``date time endpoint user cohort address`` lines into typed columns.

    Every whitespace character is a delimiter, and empty or unparseable fields become null. A line is flagged as
    malformed unless it has six fields, a date and a user; its parseable fields are still populated.
    """

    def get_field(index: int) -> Column:
        return F.expr(f"nullif(get(_fields, {index}), '')")

    fields = {
        "date": parse_date(get_field(0)),
        "endpoint": get_field(2),
        "user_id": parse_id(get_field(3)),
        "cohort_id": parse_id(get_field(4)),
        "source_ip": get_field(5),
    }
    return (
        with_expensive_column(lines, "_fields", F.split("line", r"\s"))
        .withColumns(fields)
        .withColumn(
            "is_malformed",
            F.expr("size(_fields) != 6 OR date IS NULL OR user_id IS NULL"),
        )
        .drop("_fields")
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse access log lines in Combined Log Format into typed columns.

    Dash placeholders and unparseable timestamps become null. All fields of a malformed line are null.
    """
    # Lines contain no newlines, so a single regex match can emit all seven capture groups, newline-delimited.
    groups = F.regexp_replace(
        "line", _ACCESS_LINE_PATTERN, "$1\n$2\n$3\n$4\n$5\n$6\n$7"
    )
    fields = {
        "ip": F.expr("if(size(_fields) = 7, _fields[0], NULL)"),
        "timestamp": parse_log_time(F.expr("get(_fields, 1)")),
        "request_method": F.expr("nullif(get(_fields, 2), '-')"),
        "status": F.expr("try_cast(get(_fields, 3) AS int)"),
        "size": F.expr("try_cast(nullif(get(_fields, 4), '-') AS bigint)"),
        "destination": F.expr("nullif(get(_fields, 5), '-')"),
        "request_agent": F.expr("nullif(get(_fields, 6), '-')"),
        "is_malformed": F.expr("size(_fields) != 7"),
    }
    return (
        with_expensive_column(lines, "_fields", F.split(groups, "\n"))
        .withColumns(fields)
        .drop("_fields")
    )
