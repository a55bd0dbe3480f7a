SELECT column_name, count(*) FILTER (WHERE is_missing) AS number_missing_rows,
       number_missing_rows / count(*) AS percent_rows_missing
FROM ${parcel_cells}
GROUP BY column_name
