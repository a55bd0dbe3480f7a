WITH texts AS (SELECT COLUMNS(* EXCLUDE (row_id, datetime))::VARCHAR FROM ${clean_activity_log}),
counts AS (
    SELECT column_name, value, count(value) AS n_rows
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, sum(n_rows)::BIGINT AS n, count(value) AS n_distinct,
       first(value ORDER BY n_rows DESC, value) AS top_value, nullif(max(n_rows), 0) AS top_count
FROM counts
GROUP BY column_name
