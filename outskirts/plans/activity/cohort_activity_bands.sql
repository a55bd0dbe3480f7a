WITH settings AS (SELECT 30 AS span, 1.5 AS weight),
counts AS (
    SELECT cohort_id AS series, datetime::DATE - DATE '1970-01-01' AS step, count(endpoint) AS value
    FROM ${clean_activity_log}
    WHERE cohort_id IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
)
SELECT series AS cohort_id, DATE '1970-01-01' + step::INT AS date, name AS cohort, value AS pages,
       midband, ub, lb, pct_b
FROM ${band_rule} LEFT JOIN cohorts ON id = series
