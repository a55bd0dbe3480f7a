WITH homes AS MATERIALIZED (
    SELECT *, row_number() OVER () AS sale
    FROM ${property_extract}
    WHERE propertylandusetypeid != 274 AND bedroomcnt > 0 AND bathroomcnt > 0 AND coalesce(unitcnt, 1) <= 1
      AND calculatedfinishedsquarefeet >= 500
), kept_cells AS (
    SELECT *
    FROM (SELECT sale, COLUMNS(* EXCLUDE (sale)) IS NOT NULL FROM homes)
         UNPIVOT (is_filled FOR column_name IN (COLUMNS(* EXCLUDE (sale))))
    WINDOW w AS (PARTITION BY column_name)
    QUALIFY count_if(is_filled) OVER w >= round_even(0.5::DOUBLE * count(*) OVER w, 0)
), complete AS (
    SELECT sale
    FROM kept_cells
    GROUP BY sale
    HAVING count_if(is_filled) >= round_even(0.7::DOUBLE * count(*), 0)
       AND bool_and(is_filled OR regexp_matches(column_name, '^property|census') OR column_name IN (
           'id', 'calculatedbathnbr', 'finishedsquarefeet12', 'fullbathcnt', 'heatingorsystemtypeid',
           'unitcnt', 'heatingorsystemdesc', 'lotsizesquarefeet', 'buildingqualitytypeid'))
)
SELECT parcelid, logerror, trunc(fips)::INT AS fips, latitude, longitude, bedroomcnt AS bedrooms,
       bathroomcnt AS bathrooms, calculatedfinishedsquarefeet AS square_feet, taxvaluedollarcnt AS tax_value,
       landtaxvaluedollarcnt AS land_tax_value, structuretaxvaluedollarcnt AS structure_tax_value, taxamount,
       2017 - yearbuilt AS age, coalesce(lotsizesquarefeet, 7313) / 43560 AS acres,
       100 * taxamount / nullif(tax_value, 0) AS tax_rate,
       structure_tax_value / square_feet AS structure_dollar_per_sqft,
       land_tax_value / nullif(coalesce(lotsizesquarefeet, 7313), 0) AS land_dollar_per_sqft,
       bathrooms / bedrooms AS bath_bed_ratio, (regionidcity = 12447)::INT AS cola
FROM homes JOIN complete USING (sale)
WHERE taxvaluedollarcnt < 5000000
