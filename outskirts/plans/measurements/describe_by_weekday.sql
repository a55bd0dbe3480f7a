WITH observed AS (SELECT day_name AS segment, * FROM ${measurement_cells} WHERE day_name IS NOT NULL)
SELECT segment AS day_name, * EXCLUDE (segment) FROM ${summary_rule}
