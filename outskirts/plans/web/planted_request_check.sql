SELECT ip, "timestamp", request_method, size, count(*) OVER (PARTITION BY ip) AS ip_requests,
       count(*) OVER (PARTITION BY request_method) AS same_requests,
       CASE WHEN min(size) OVER () < max(size) OVER ()
            THEN (size - avg(size) OVER ()) / stddev_pop(size) OVER () END AS size_z,
       coalesce(ip_requests <= 2 OR abs(size_z) + 1e-9 >= 2, false) AS is_caught
FROM ${clean_requests}
QUALIFY line_id IS NULL
