-- The clean request table. line_id is null for the requests entered by hand.
WITH timed AS (SELECT * REPLACE (translate(time_text, '[]', '') AS time_text) FROM manual_requests)
SELECT line_id, "timestamp", ip,
       regexp_replace(replace(request_method, '"', ''), '\?page=\d+', '', 'g') AS request_method, status, size,
       replace(destination, '"', '') AS destination, replace(request_agent, '"', '') AS request_agent,
       size / 1048576 AS size_mb
FROM (SELECT * FROM ${access_log_scan} WHERE NOT is_malformed UNION ALL BY NAME SELECT * FROM ${log_time_rule})
