WITH settings AS (SELECT span, unnest([1.5, 2, 3])::DOUBLE AS weight FROM (SELECT unnest([7, 14, 30]) AS span)),
counts AS (SELECT user_id AS series, date - DATE '1970-01-01' AS step, pages AS value FROM ${daily_pages})
SELECT span, weight, count(pct_b) AS scored_days, count(*) FILTER (WHERE pct_b > 1) AS days_above,
       count(*) FILTER (WHERE pct_b < 0) AS days_below,
       count(DISTINCT series) FILTER (WHERE pct_b NOT BETWEEN 0 AND 1) AS users_flagged
FROM settings LEFT JOIN ${band_rule} USING (span, weight)
GROUP BY span, weight
