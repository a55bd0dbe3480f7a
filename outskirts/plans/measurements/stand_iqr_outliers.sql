WITH fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER stand AS q1, quantile_cont(value, 0.75) OVER stand AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM ${measurement_cells}
    WHERE stand_id IS NOT NULL
    WINDOW stand AS (PARTITION BY stand_id, measure)
)
SELECT row_id, measure, stand_id, value, if(abs(low) <= 1e-9, 0, low) AS lower_bound,
       if(abs(high) <= 1e-9, 0, high) AS upper_bound, if(value < low, 'low', 'high') AS side
FROM fenced
WHERE value NOT BETWEEN low - 1e-9 AND high + 1e-9
