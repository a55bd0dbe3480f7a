SELECT user_id, hit_date, count(ip) AS n_values, coalesce(string_agg(ip, '' ORDER BY row_id), '') AS ip_trail
FROM page_hits
WHERE user_id IS NOT NULL AND hit_date IS NOT NULL
GROUP BY ALL
