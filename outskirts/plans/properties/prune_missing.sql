SELECT parcelid, count(*)::INT AS kept_columns, count_if(NOT is_missing)::INT AS filled_columns
FROM (
    SELECT * FROM ${parcel_cells}
    WINDOW w AS (PARTITION BY column_name)
    QUALIFY count_if(NOT is_missing) OVER w >= round_even(0.5::DOUBLE * count(*) OVER w, 0)
)
GROUP BY parcelid
HAVING filled_columns >= round_even(0.7::DOUBLE * kept_columns, 0)
