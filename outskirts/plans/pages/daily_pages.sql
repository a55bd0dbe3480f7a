SELECT user_id, date, count(endpoint) AS pages FROM ${page_log_scan} WHERE NOT is_malformed GROUP BY ALL
