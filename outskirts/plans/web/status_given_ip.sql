SELECT ip, status, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY ip) AS p_status_given_ip,
       sum(count(*)) OVER (PARTITION BY status) / sum(count(*)) OVER () AS p_status,
       p_status_given_ip / p_status AS lift
FROM ${clean_requests}
WHERE status IS NOT NULL
GROUP BY ip, status
