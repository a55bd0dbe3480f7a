WITH settings AS (SELECT 30 AS span, 1.5 AS weight),
counts AS (
    SELECT ip AS series, floor(epoch("timestamp") / 3600)::BIGINT AS step, count(*) AS value
    FROM ${clean_requests}
    WHERE "timestamp" IS NOT NULL
    GROUP BY ALL
)
SELECT series AS ip, make_timestamp(step * 3600000000) AS hour_start, value AS requests, midband, ub, pct_b
FROM ${band_rule}
WHERE pct_b > 1
