SELECT date, pages, requests
FROM (SELECT date, count(endpoint) AS pages FROM ${page_log_scan} WHERE NOT is_malformed GROUP BY ALL)
FULL JOIN (
    SELECT "timestamp"::DATE AS date, count(*) AS requests
    FROM ${clean_requests}
    WHERE "timestamp" IS NOT NULL
    GROUP BY ALL
) USING (date)
