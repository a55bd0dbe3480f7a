SELECT row_number() OVER (ORDER BY row_id)::INT AS position,
       row_id, datetime, endpoint, user_id, cohort, ip, is_data_science
FROM ${clean_activity_log}
QUALIFY position <= 5
