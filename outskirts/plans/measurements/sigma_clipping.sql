WITH RECURSIVE kept AS (
    SELECT measure, 0 AS rounds, value FROM ${measurement_cells}
    UNION ALL
    SELECT measure, rounds + 1, value
    FROM (
        SELECT *, min(value) OVER w < max(value) OVER w
                  AND abs(value - avg(value) OVER w) / stddev_pop(value) OVER w + 1e-9 >= 3 AS is_out
        FROM kept
        WINDOW w AS (PARTITION BY measure)
    )
    QUALIFY bool_or(is_out) OVER (PARTITION BY measure) AND NOT is_out
)
SELECT measure, rounds, count(value) AS n_kept,
       max(count(value)) OVER (PARTITION BY measure) - count(value) AS n_removed,
       avg(value) AS mean, stddev_pop(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM kept
GROUP BY measure, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY measure)
