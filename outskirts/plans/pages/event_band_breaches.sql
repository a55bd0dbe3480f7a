WITH settings AS (SELECT 30 AS span, 1.5 AS weight),
counts AS (
    SELECT user_id AS series, ts::DATE - DATE '1970-01-01' AS step, count(event_type) AS value
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT series AS user_id, DATE '1970-01-01' + step::INT AS date, value AS pages, midband, ub, lb, pct_b,
       if(pct_b > 1, 'above', 'below') AS side
FROM ${band_rule}
WHERE pct_b NOT BETWEEN 0 AND 1
