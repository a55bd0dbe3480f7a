WITH features AS (
    SELECT 0 AS part, row_id AS id, cohort_id AS a, hour AS b, 0 AS c, 0.1 AS eps, 20 AS min_samples
    FROM ${clean_activity_log}
    WHERE is_data_science AND hour IS NOT NULL
)
SELECT id AS row_id, a AS cohort_id, b AS hour, x AS scaled_cohort_id, y AS scaled_hour, label
FROM ${density_rule}
