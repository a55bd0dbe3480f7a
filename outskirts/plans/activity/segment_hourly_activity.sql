SELECT hour, count(ip) AS all_hits, count(ip) FILTER (WHERE is_data_science) AS segment_hits
FROM ${clean_activity_log}
WHERE hour IS NOT NULL
GROUP BY hour
