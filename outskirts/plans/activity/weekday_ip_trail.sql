SELECT weekday, min(row_id) AS first_id, count(ip) AS n_values,
       coalesce(string_agg(ip, '' ORDER BY row_id), '') AS ip_trail
FROM ${clean_activity_log}
WHERE weekday IS NOT NULL
GROUP BY weekday, row_id // 100000
