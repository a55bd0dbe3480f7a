"""Read CSV files with headers, using declared or inferred column types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from outskirts.frames import repartition_small_scan
from outskirts.functions.sql import quoted, text
from outskirts.operators.columnwise import aggregate_per_column

# Quotes inside a field are escaped by doubling; there is no other escape character.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Write null as an empty field and an empty string as "". Preserve whitespace and microsecond precision.
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable, so keep them small.
    "maxRecordsPerFile": 1_000_000,
}

# By default Spark also reads "" as null. With a sentinel that never occurs in the data, only empty fields are null.
EXACT_READ_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": "\uffff-null-6f1c0a7e52d94b3c",
}

_KIND_BY_SQL_TYPE = {
    "bigint": "integer",
    "decimal(38,0)": "integer",
    "double": "float",
    "date": "date",
    "string": "text",
}
_NUMBER_PATTERN = "[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity|inf)"

# A line is a complete record if each field either has matching quotes or does not start with a quote.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_csv_text(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read a CSV file or directory with all columns as strings. Empty fields and ``NaN`` become null.

    An unnamed first column, such as an exported row index, is named ``row_id``. Mismatched headers across files
    raise an error. Large files are split across tasks unless a field contains a newline. Detecting this takes one
    extra scan; pass ``multiline`` to skip it.
    """
    if multiline is None:
        line = F.col("value")
        multiline = (
            not spark.read.text(path)
            .filter(line.contains('"') & ~line.rlike(_RECORD_PATTERN))
            .isEmpty()
        )
    options = {
        **_DIALECT,
        "multiLine": multiline,
        "nullValue": "NaN",
        "emptyValue": "NaN",
    }
    df = spark.read.options(**options).csv(path)
    column_names = [
        ("row_id" if name == "_c0" and "row_id" not in df.columns else name)
        for name in df.columns
    ]
    if len(df.inputFiles()) > 1:
        # Spark validates each header against the schema, so the schema must use the raw header names.
        first_row = (
            spark.read.options(**options).csv(path, df.schema, header=False).first()
        )
        header_names = [name or "NaN" for name in first_row]
        if len({name.lower() for name in header_names}) < len(header_names):
            raise ValueError(
                f"The files in {path} cannot be matched by header, because it repeats a name: {header_names}"
            )
        schema = StructType([StructField(name, StringType()) for name in header_names])
        df = spark.read.options(**options).csv(path, schema, enforceSchema=False)
    return (
        repartition_small_scan(df.toDF(*column_names))
        if multiline
        else df.toDF(*column_names)
    )


def infer_kinds(df: DataFrame) -> DataFrame:
    """Infer whether each string column holds ``integer``, ``float``, ``date`` or ``text`` values.

    Scans all rows. Also returns each column's position and its non-null and null counts after casting.
    """
    typed_df = _with_inferred_types(df)
    column_info = {
        quoted(name): (index, _KIND_BY_SQL_TYPE[dtype])
        for index, (name, dtype) in enumerate(typed_df.dtypes, start=1)
    }

    def build_stat_exprs(column: str) -> dict[str, str]:
        position, kind = column_info[column]
        return {
            "position": str(position),
            "inferred_kind": text(kind),
            "n_present": f"count({column})",
            "n_missing": f"count(*) - count({column})",
        }

    return aggregate_per_column(
        typed_df, typed_df.columns, build_stat_exprs, label="column_name"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    numbers: Sequence[str] = (),
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory, inferring the narrowest type that fits all values in each column.

    Integers beyond 64 bits become decimals, and beyond 38 digits doubles. Passing ``numbers`` skips type inference:
    those columns are cast to double (null if unparseable) and the rest remain strings.
    """
    df = read_csv_text(spark, path, multiline)
    return (
        _cast_columns(df, dict.fromkeys(numbers, "double"))
        if numbers
        else _with_inferred_types(df)
    )


def _with_inferred_types(df: DataFrame) -> DataFrame:
    def build_type_inference_expr(column: str) -> dict[str, str]:
        def full_match_sql(pattern: str) -> str:
            return rf"{column} RLIKE r'\A({pattern})\z'"

        def all_castable_sql(pattern: str, dtype: str) -> str:
            return f"count_if({full_match_sql(pattern)} AND try_cast({column} AS {dtype}) IS NOT NULL) = count({column})"

        return {"type": f"""
                CASE WHEN count({column}) = 0 THEN 'string'
                     WHEN {all_castable_sql("[+-]?[0-9]+", "bigint")} THEN 'bigint'
                     WHEN every({full_match_sql("[+-]?0*[0-9]{1,38}")}) THEN 'decimal(38,0)'
                     WHEN every({full_match_sql(_NUMBER_PATTERN)}) THEN 'double'
                     WHEN {all_castable_sql("[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")} THEN 'date'
                     ELSE 'string' END"""}

    return _cast_columns(
        df,
        dict(aggregate_per_column(df, df.columns, build_type_inference_expr).collect()),
    )


def _cast_columns(df: DataFrame, dtypes: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(f"try_cast({quoted(name)} AS {dtype})")
            for name, dtype in dtypes.items()
        }
    )
