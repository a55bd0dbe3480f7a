WITH settings AS (SELECT 30 AS span, 1.5 AS weight),
counts AS (SELECT user_id AS series, date - DATE '1970-01-01' AS step, pages AS value FROM ${daily_pages})
SELECT series AS user_id, DATE '1970-01-01' + step::INT AS date, value AS pages, midband, ub, lb, pct_b
FROM ${band_rule}
