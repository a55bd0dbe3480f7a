SELECT line_id,
       CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND f[1] >= '0001'
            THEN try_cast(f[1] AS DATE) END AS "date",
       nullif(f[3], '') AS endpoint,
       CASE WHEN regexp_full_match(f[4], '\d{1,18}') THEN f[4]::BIGINT END AS user_id,
       CASE WHEN regexp_full_match(f[5], '\d{1,18}') THEN f[5]::BIGINT END AS cohort_id,
       nullif(f[6], '') AS source_ip,
       len(f) != 6 OR "date" IS NULL OR user_id IS NULL AS is_malformed
FROM (SELECT line_id, regexp_split_to_array(line, '[ \t\n\v\f\r]') AS f FROM page_log_lines)
