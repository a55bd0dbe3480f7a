"""Spark SQL string builders for expressions that are generated per column or per axis."""

from pyspark.sql.types import DoubleType, FloatType, StructField

# Tolerance for comparisons against a computed threshold, so that rounding error cannot flip the result.
TOLERANCE = 1e-9


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return an exact SQL double literal; a bare ``0.7`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def finite_or_null(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN and infinite values with null."""
    cast_expr = f"double({quoted(name)})"
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"


def is_missing(field: StructField) -> str:
    """Return a SQL predicate that is true where the column is null or NaN."""
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({name} IS NULL OR isnan({name}))"
    return f"({name} IS NULL)"
