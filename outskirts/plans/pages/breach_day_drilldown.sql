WITH views AS (
    SELECT *, date = min(date) OVER (PARTITION BY user_id, source_ip) AS is_new
    FROM ${page_log_scan}
    WHERE NOT is_malformed
)
SELECT user_id, date, pages, pct_b, count(DISTINCT endpoint) AS distinct_endpoints,
       count(DISTINCT source_ip) AS distinct_ips, count(DISTINCT source_ip) FILTER (WHERE is_new) AS new_ips
FROM ${user_band_breaches} JOIN views USING (user_id, date)
WHERE side = 'above'
GROUP BY ALL
