SELECT num_cols_missing, count(*) AS num_rows, num_cols_missing / 35 AS pct_cols_missing
FROM (SELECT count_if(is_missing)::INT AS num_cols_missing FROM ${parcel_cells} GROUP BY parcelid)
GROUP BY num_cols_missing
