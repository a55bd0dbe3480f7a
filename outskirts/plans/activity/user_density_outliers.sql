WITH features AS (
    SELECT 0 AS part, user_id AS id, count(DISTINCT datetime::DATE) AS a, count(DISTINCT endpoint) AS b,
           count(DISTINCT ip) AS c, 0.1 AS eps, 20 AS min_samples
    FROM ${clean_activity_log}
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT id AS user_id, a AS active_days, b AS distinct_endpoints, c AS distinct_ips, label FROM ${density_rule}
