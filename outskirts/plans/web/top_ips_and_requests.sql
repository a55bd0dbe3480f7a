SELECT column_name, value, count(*) AS requests,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC)::INT AS top_rank
FROM (SELECT ip, request_method FROM ${clean_requests}) UNPIVOT (value FOR column_name IN (ip, request_method))
GROUP BY column_name, value
QUALIFY top_rank <= 10
