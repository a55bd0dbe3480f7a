WITH log AS ${clean_activity_log},
filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM log) ON COLUMNS(*) INTO NAME column_name VALUE n_non_null),
layout(position, column_name, data_type) AS (VALUES
    (1, 'row_id', 'bigint'), (2, 'hit_date', 'string'), (3, 'hit_time', 'string'), (4, 'endpoint', 'string'),
    (5, 'user_id', 'bigint'), (6, 'cohort_id', 'bigint'), (7, 'ip', 'string'), (8, 'id', 'bigint'),
    (9, 'cohort', 'string'), (10, 'datetime', 'timestamp_ntz'), (11, 'year', 'int'), (12, 'month', 'int'),
    (13, 'day', 'int'), (14, 'hour', 'int'), (15, 'weekday', 'string'), (16, 'is_data_science', 'boolean'))
SELECT column_name, position, data_type, n_non_null, (SELECT count(*) FROM log) - n_non_null AS n_null,
       (SELECT count(*) FROM log) AS total_rows, 16 AS total_columns
FROM layout JOIN filled USING (column_name)
