SELECT user_id, count(*) AS hits, count(*) FILTER (WHERE cohort_id IS NULL) AS null_cohort_hits,
       count(*) FILTER (WHERE cohort_id IS NOT NULL AND id IS NULL) AS unknown_cohort_hits,
       bool_and(id IS NULL) AS never_in_cohort
FROM ${activity_log_extract}
GROUP BY user_id
HAVING bool_or(id IS NULL)
