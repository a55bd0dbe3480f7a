-- Bollinger bands by their definition, for counts(series, step, value) and settings(span, weight).
-- Steps further back than 1000 weigh too little to matter at the spans in use.
WITH filled AS MATERIALIZED (
    SELECT series, step, coalesce(value, 0) AS value,
           min(coalesce(value, 0)) OVER so_far < max(coalesce(value, 0)) OVER so_far AS has_varied
    FROM (SELECT series, unnest(generate_series(min(step), max(step))) AS step FROM counts GROUP BY series)
    LEFT JOIN counts USING (series, step)
    WINDOW so_far AS (PARTITION BY series ORDER BY step)
), history AS (
    SELECT now.series, now.step, now.value, now.has_varied, span,
           pow(1 - 2 / (span + 1), now.step - past.step) AS w, now.value - past.value AS rise
    FROM (SELECT *, unnest(generate_series(step - 1000, step)) AS earlier FROM filled) now
    JOIN filled past ON past.series = now.series AND past.step = now.earlier,
    (SELECT DISTINCT span FROM settings)
), moments AS (
    SELECT series, step, value, has_varied, span, sum(w * rise) / sum(w) AS deviation,
           sqrt((sum(w * rise * rise) - pow(sum(w * rise), 2) / sum(w))
                / nullif(sum(w) - sum(w * w) / sum(w), 0)) AS std
    FROM history
    GROUP BY ALL
)
SELECT series, step, value, span, weight, value - deviation AS midband,
       midband + weight * std AS ub, midband - weight * std AS lb,
       CASE WHEN has_varied THEN 0.5 + coalesce(deviation / nullif(2 * weight * std, 0), 0) END AS pct_b
FROM moments JOIN settings USING (span)
