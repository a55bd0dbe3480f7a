"""Schemas and readers for the raw input tables, each stored as ``<data_dir>/<name>.parquet``."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructField, StructType

from outskirts.scratch import checkpointed
from outskirts.sources.csv_files import read_csv
from outskirts.sources.filesystem import Folder
from outskirts.sources.jdbc import Database

SCHEMAS = {
    "page_hits": """
        row_id bigint, hit_date string, hit_time string, endpoint string, user_id bigint,
        cohort_id bigint, ip string""",
    "cohorts": """
        id bigint, name string, slack string, start_date date, end_date date, created_at timestamp_ntz,
        updated_at timestamp_ntz, deleted_at timestamp_ntz, program_id int""",
    "page_log_lines": "line_id bigint, line string",
    "access_log_lines": "line_id bigint, line string",
    "manual_requests": """
        ip string, time_text string, request_method string, status int, size bigint, destination string,
        request_agent string""",
    "stand_days": """
        row_id bigint, stand_id bigint, sale_date date, day_name string, temperature double,
        rainfall double, flyers int, price double, cups_sold int""",
    "grocery_customers": """
        customer_id bigint, channel int, region int, fresh bigint, milk bigint, grocery bigint,
        frozen bigint, detergents_paper bigint, delicassen bigint""",
    "parcels": """
        parcelid bigint, id bigint, latitude double, longitude double, fips double,
        propertylandusetypeid int, bedroomcnt double, bathroomcnt double, calculatedbathnbr double,
        fullbathcnt double, calculatedfinishedsquarefeet double, finishedsquarefeet12 double,
        unitcnt double, lotsizesquarefeet double, buildingqualitytypeid double, yearbuilt double,
        taxvaluedollarcnt double, structuretaxvaluedollarcnt double, landtaxvaluedollarcnt double,
        taxamount double, regionidcity double, regionidcounty double, regionidzip double, roomcnt double,
        assessmentyear double, censustractandblock double, rawcensustractandblock double,
        propertycountylandusecode string, propertyzoningdesc string, heatingorsystemtypeid int,
        airconditioningtypeid int, architecturalstyletypeid int, buildingclasstypeid int, storytypeid int,
        typeconstructiontypeid int""",
    "parcel_transactions": "parcelid bigint, logerror double, transactiondate date",
    "property_codes": "kind string, code int, description string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a raw table exists."""
    return Folder(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_any_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` as a known raw table, or else as a path: Parquet if it ends in ``.parquet``, otherwise CSV.

    A path that is neither absolute nor a URI is resolved against ``data_dir``.
    """
    if name in SCHEMAS:
        return read_table(spark, data_dir, name)
    path = name if re.match(r"([\w+.-]+:)?/", name) else f"{data_dir}/{name}"
    return (
        spark.read.parquet(path)
        if name.rstrip("/").endswith(".parquet")
        else read_csv(spark, path)
    )


def fetch_table(
    spark: SparkSession,
    source: str,
    name: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a raw table from a directory, or from a ``jdbc:`` URL using the given connection properties."""
    if not source.startswith("jdbc:"):
        return read_table(spark, source, name)
    first_field = StructType.fromDDL(SCHEMAS[name])[0]
    partition_column = (
        first_field.name if isinstance(first_field.dataType, IntegralType) else None
    )
    return conform_to_schema(
        Database(source, properties or {}).read_table(spark, name, partition_column),
        name,
    )


def fetch_once(
    spark: SparkSession,
    source: str,
    name: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like :func:`fetch_table`, but checkpoint JDBC reads so that every pass of a job sees the same rows."""
    df = fetch_table(spark, source, name, properties)
    return checkpointed(df) if source.startswith("jdbc:") else df


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match a raw table's schema. Values that cannot be cast become null."""

    def build_cast_expr(field: StructField) -> str:
        value_expr = field.name
        if isinstance(field.dataType, IntegralType):
            # Exports often write integer columns that contain nulls as floats, e.g. 14.0.
            decimal_expr = f"try_cast({value_expr} AS decimal(38, 18))"
            value_expr = f"if({decimal_expr} % 1 = 0, {decimal_expr}, NULL)"
        return (
            f"try_cast({value_expr} AS {field.dataType.simpleString()}) AS {field.name}"
        )

    return df.selectExpr(*map(build_cast_expr, StructType.fromDDL(SCHEMAS[name])))
