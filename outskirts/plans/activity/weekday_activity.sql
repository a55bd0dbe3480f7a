SELECT weekday, row_number() OVER (ORDER BY weekday)::INT AS position, count(*) AS n_rows,
       count(endpoint) AS n_endpoint, count(user_id) AS n_user_id, count(cohort_id) AS n_cohort_id,
       count(cohort) AS n_cohort, count(ip) AS n_ip, coalesce(sum(user_id), 0)::DECIMAL(38, 0) AS user_id_sum
FROM ${clean_activity_log}
WHERE weekday IS NOT NULL
GROUP BY weekday
