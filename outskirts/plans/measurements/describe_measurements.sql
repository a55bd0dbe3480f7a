WITH observed AS (SELECT 0 AS segment, * FROM ${measurement_cells})
SELECT * EXCLUDE (segment) FROM ${summary_rule}
