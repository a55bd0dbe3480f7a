WITH settings AS (SELECT 30 AS span, 1.5 AS weight),
counts AS (
    SELECT 0 AS series, floor(epoch("timestamp") / 60)::BIGINT AS step, count(*) AS value
    FROM ${clean_requests}
    WHERE "timestamp" IS NOT NULL
    GROUP BY ALL
)
SELECT make_timestamp(step * 60000000) AS minute_start, value AS requests, midband, ub, lb, pct_b
FROM ${band_rule}
