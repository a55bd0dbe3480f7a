-- One row per parcel and column, saying whether the value is missing.
SELECT parcel AS parcelid, column_name, is_missing
FROM (
    SELECT parcelid AS parcel,
           COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(try_cast(COLUMNS(*) AS DOUBLE)))
    FROM parcels
) UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (parcel))))
