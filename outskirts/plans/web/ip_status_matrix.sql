SELECT ip,
       nullif(count(*) FILTER (WHERE status = 200), 0) AS status_200,
       nullif(count(*) FILTER (WHERE status = 301), 0) AS status_301,
       nullif(count(*) FILTER (WHERE status = 304), 0) AS status_304,
       nullif(count(*) FILTER (WHERE status = 404), 0) AS status_404,
       nullif(count(*) FILTER (WHERE status = 499), 0) AS status_499,
       nullif(count(*) FILTER (WHERE status = 500), 0) AS status_500,
       nullif(count(*) FILTER (WHERE status NOT IN (200, 301, 304, 404, 499, 500)), 0) AS status_other
FROM ${clean_requests}
WHERE status IS NOT NULL
GROUP BY ip
