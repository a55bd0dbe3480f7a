SELECT row_id, measure, value,
       CASE WHEN min(value) OVER w < max(value) OVER w
            THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w END AS z
FROM ${measurement_cells}
WINDOW w AS (PARTITION BY measure)
