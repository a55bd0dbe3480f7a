SELECT "timestamp", ip, request_method, status, size, q1 - 3 * (q3 - q1) AS lower_bound,
       q3 + 3 * (q3 - q1) AS upper_bound, if(size < lower_bound, 'low', 'high') AS side
FROM (
    SELECT *, quantile_cont(size, 0.25) OVER alike AS q1, quantile_cont(size, 0.75) OVER alike AS q3
    FROM ${clean_requests}
    WHERE request_method IS NOT NULL AND status IS NOT NULL
    WINDOW alike AS (PARTITION BY request_method, status)
)
WHERE size NOT BETWEEN lower_bound AND upper_bound
