WITH pauses AS (
    SELECT user_id, "datetime", endpoint, ip,
           epoch("datetime") - epoch(lag("datetime") OVER (PARTITION BY user_id ORDER BY "datetime")) AS pause
    FROM ${clean_activity_log}
    WHERE user_id IS NOT NULL AND "datetime" IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY "datetime") AS visit FROM pauses
), visits AS (
    SELECT user_id, min("datetime") AS visit_start, max("datetime") AS visit_end, count(*) AS hits,
           count(DISTINCT endpoint) AS distinct_endpoints, count(DISTINCT ip) AS distinct_ips
    FROM numbered
    GROUP BY user_id, visit
), quartiles AS (
    SELECT quantile_cont(distinct_endpoints, 0.25) AS q1, quantile_cont(distinct_endpoints, 0.75) AS q3 FROM visits
)
SELECT visits.*, q3 + 3 * (q3 - q1) AS upper_bound, distinct_endpoints > upper_bound AS is_outlier
FROM visits, quartiles
