SELECT ip, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share, count(*) <= 2 AS is_rare,
       count(request_method) AS n_request_method, count(status) AS n_status, count(size) AS n_size,
       count(destination) AS n_destination, count(request_agent) AS n_request_agent
FROM ${clean_requests}
GROUP BY ip
