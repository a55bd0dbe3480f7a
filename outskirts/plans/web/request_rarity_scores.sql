WITH counted AS (
    SELECT "timestamp", ip, request_method, status, destination, request_agent, count(*) OVER () AS n,
           [count(*) OVER (PARTITION BY ip), count(*) OVER (PARTITION BY request_method),
            count(*) OVER (PARTITION BY status), count(*) OVER (PARTITION BY destination),
            count(*) OVER (PARTITION BY request_agent)] AS counts
    FROM ${clean_requests}
)
SELECT * EXCLUDE (n, counts), list_sum([ln(n / c) FOR c IN counts]) AS surprise,
       ['ip', 'request_method', 'status', 'destination', 'request_agent'][list_position(counts, list_min(counts))]
           AS rarest_field,
       list_min(counts) AS rarest_count, list_min(counts) <= 2 AS is_rare
FROM counted
