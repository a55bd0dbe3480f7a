"""Build a clean home sales table with derived features from raw parcels and transactions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.columnwise import nullify_non_finite
from outskirts.operators.missing import MissingBitmask
from outskirts.scratch import new_scratch_path
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import fetch_table, read_table

# Land use codes to extract, and those that count as single-unit homes.
EXTRACTED_LAND_USES = (261, 262, 263, 264, 268, 273, 274, 276, 279)
SINGLE_UNIT_LAND_USES = (261, 262, 263, 264, 266, 268, 273, 276, 279)

# Code kinds in the property_codes lookup table. Each decodes the column <kind>typeid.
CODE_KINDS = (
    "airconditioning",
    "architecturalstyle",
    "buildingclass",
    "heatingorsystem",
    "propertylanduse",
    "story",
    "typeconstruction",
)

# Redundant columns, excluded from the row completeness check.
IGNORED_COLUMNS = (
    "id",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "censustractandblock",
    "rawcensustractandblock",
    "propertycountylandusecode",
    "propertylandusedesc",
    "propertylandusetypeid",
    "propertyzoningdesc",
)

# Defaults used to impute missing values.
FILL_DEFAULTS = {
    "unitcnt": 1,
    "heatingorsystemdesc": "None",
    "lotsizesquarefeet": 7313,
    "buildingqualitytypeid": 6,
}

MIN_SQUARE_FEET = 500
MAX_TAX_VALUE = 5_000_000
REGISTER_YEAR = 2017
SQUARE_FEET_PER_ACRE = 43_560
LOS_ANGELES_CITY = 12447

_COLUMN_RENAMES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "square_feet",
    "taxvaluedollarcnt": "tax_value",
    "landtaxvaluedollarcnt": "land_tax_value",
    "structuretaxvaluedollarcnt": "structure_tax_value",
}
_REQUIRED_COLUMNS = {
    *(
        "parcelid",
        "logerror",
        "fips",
        "latitude",
        "longitude",
        "taxamount",
        "yearbuilt",
        "regionidcity",
    ),
    *_COLUMN_RENAMES,
    *FILL_DEFAULTS,
}
_TABLES = ("parcels", "parcel_transactions", "property_codes")
_JOINED_COLUMNS = (
    "logerror",
    "transactiondate",
    *(f"{kind}desc" for kind in CODE_KINDS),
)


def extract_sales(
    parcels: DataFrame, transactions: DataFrame, codes: DataFrame
) -> DataFrame:
    """Join geocoded homes to their code descriptions and the latest sale date per parcel and ``logerror``."""
    return _join_sales_and_codes(_filter_geocoded_homes(parcels), transactions, codes)


def build_home_features(
    sales: DataFrame, max_square_feet: float | None = None
) -> DataFrame:
    """Build features for single-unit homes that have all required values after imputation.

    The required columns depend on the data, so ``sales`` is evaluated eagerly. The tax value cap is applied
    only after those columns are chosen. Division by zero yields a null feature.
    """
    return _build_complete_features(
        _filter_single_unit_homes(sales),
        MissingBitmask(sales.columns),
        ["*"],
        max_square_feet,
    )


def live_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property extract directly from the raw tables."""
    return extract_sales(*(read_table(spark, data_dir, name) for name in _TABLES))


def live_property_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Build the selected features from the raw tables, pruning unused columns before joining and checkpointing."""
    parcels, transactions, codes = (
        read_table(spark, data_dir, name) for name in _TABLES
    )
    missing_mask = MissingBitmask([*parcels.columns, *_JOINED_COLUMNS])
    keep_columns = [*_REQUIRED_COLUMNS, *(f"{kind}typeid" for kind in CODE_KINDS)]
    homes = missing_mask.folded(
        _filter_single_unit_homes(_filter_geocoded_homes(parcels)), keep_columns
    )
    return _build_complete_features(
        _join_sales_and_codes(homes, transactions, codes), missing_mask, columns, None
    )


def property_extract(
    spark: SparkSession,
    source: str,
    cache_dir: str,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return geocoded home sales with decoded attributes, cached as CSV in ``cache_dir`` on the first run.

    ``source`` is a directory of raw tables, or a ``jdbc:`` URL with connection ``properties``. Later runs read
    only the cache.
    """

    def build_extract() -> DataFrame:
        return extract_sales(
            *(fetch_table(spark, source, name, properties) for name in _TABLES)
        )

    return get_named_store(spark, cache_dir, "property_extract", "csv").read_or_build(
        build_extract
    )


def property_features(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    max_square_feet: float | None = None,
) -> DataFrame:
    """Build features for the single-unit homes with complete records in the cached extract.

    Without a ``cache_dir``, the extract is rebuilt on every call.
    """
    sales = property_extract(
        spark, data_dir, cache_dir or new_scratch_path(spark, "extract")
    )
    return build_home_features(sales, max_square_feet)


def _filter_geocoded_homes(parcels: DataFrame) -> DataFrame:
    parcels = nullify_non_finite(
        parcels, [name for name, dtype in parcels.dtypes if dtype == "double"]
    )
    homes = parcels.filter(F.col("propertylandusetypeid").isin(*EXTRACTED_LAND_USES))
    return homes.dropna(subset=["latitude", "longitude"])


def _filter_single_unit_homes(homes: DataFrame) -> DataFrame:
    return homes.filter(
        F.col("propertylandusetypeid").isin(*SINGLE_UNIT_LAND_USES)
    ).filter(
        f"""bedroomcnt > 0 AND bathroomcnt > 0 AND (unitcnt IS NULL OR unitcnt <= 1)
            AND calculatedfinishedsquarefeet >= {MIN_SQUARE_FEET}"""
    )


def _join_sales_and_codes(
    homes: DataFrame, transactions: DataFrame, codes: DataFrame
) -> DataFrame:
    latest_transactions = (
        nullify_non_finite(transactions, ["logerror"])
        .groupBy("parcelid", "logerror")
        .agg(F.max("transactiondate").alias("transactiondate"))
    )
    # This join reshuffles the sales, which lets Spark split partitions skewed by a parcel with many sales.
    sales = homes.join(latest_transactions, "parcelid")
    # A join key that is unique across kinds lets all joins share one lookup, which Spark scans and broadcasts once.
    code_lookup = codes.filter(F.col("kind").isin(*CODE_KINDS)).select(
        _code_join_key(F.col("kind"), "code"), "description"
    )
    for kind in CODE_KINDS:
        join_condition = _code_join_key(F.lit(kind), f"{kind}typeid") == F.col(
            f"_{kind}_number"
        )
        sales = sales.join(
            code_lookup.toDF(f"_{kind}_number", f"{kind}desc"), join_condition, "left"
        )
    return sales.selectExpr(*homes.columns, *_JOINED_COLUMNS)


def _code_join_key(kind: Column, code_column: str) -> Column:
    """Return a unique numeric join key for a (kind, code) pair, or null if the code is null."""
    return F.col(code_column).cast("bigint") * len(CODE_KINDS) + F.array_position(
        F.lit(list(CODE_KINDS)), kind
    )


def _build_complete_features(
    homes: DataFrame,
    missing_mask: MissingBitmask,
    columns: Sequence[str],
    max_square_feet: float | None,
) -> DataFrame:
    """Checkpoint only the selected features, missing-value bitmask and cap flag, then filter rows on the latter two."""
    within_caps = F.col("tax_value") < MAX_TAX_VALUE
    if max_square_feet is not None:
        within_caps &= F.col("square_feet") < max_square_feet
    features = _derive_features(
        missing_mask.folded(homes, list(_REQUIRED_COLUMNS)).fillna(FILL_DEFAULTS)
    )
    output_columns = features.drop("_gaps").select(*columns).columns
    pruned_df, retained_columns = missing_mask.pruned(
        features.select(*output_columns, "_gaps", within_caps.alias("_within_caps"))
    )
    if dropped_required := sorted(_REQUIRED_COLUMNS.difference(retained_columns)):
        raise ValueError(
            f"Too many homes lack {', '.join(dropped_required)}, which the property features need"
        )
    required_columns = set(retained_columns).difference(IGNORED_COLUMNS, FILL_DEFAULTS)
    return pruned_df.filter(
        f"_within_caps AND {missing_mask.count(required_columns)} = 0"
    ).select(*output_columns)


def _derive_features(homes: DataFrame) -> DataFrame:
    return homes.withColumnsRenamed(_COLUMN_RENAMES).selectExpr(
        "parcelid",
        "logerror",
        "try_cast(fips AS int) AS fips",
        "latitude",
        "longitude",
        *_COLUMN_RENAMES.values(),
        "taxamount",
        f"{REGISTER_YEAR} - yearbuilt AS age",
        f"lotsizesquarefeet / {SQUARE_FEET_PER_ACRE} AS acres",
        "try_divide(100 * taxamount, tax_value) AS tax_rate",
        "try_divide(structure_tax_value, square_feet) AS structure_dollar_per_sqft",
        "try_divide(land_tax_value, lotsizesquarefeet) AS land_dollar_per_sqft",
        "try_divide(bathrooms, bedrooms) AS bath_bed_ratio",
        f"int(regionidcity = {LOS_ANGELES_CITY}) AS cola",
        "_gaps",
    )
