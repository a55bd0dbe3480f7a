SELECT row_id, measure, k, value, lower_bound, upper_bound, if(value < lower_bound, 'low', 'high') AS side
FROM ${measurements_long} JOIN ${iqr_bounds} USING (measure)
WHERE value NOT BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9
