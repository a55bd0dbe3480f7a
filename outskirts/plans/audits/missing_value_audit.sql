WITH raw AS (
    SELECT 'page_hits' AS table_name, to_json(t) AS fields FROM (SELECT COLUMNS(*) IS NULL FROM page_hits) t
    UNION ALL SELECT 'cohorts', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM cohorts) t
    UNION ALL SELECT 'grocery_customers', to_json(t) FROM (SELECT COLUMNS(*) IS NULL FROM grocery_customers) t
    UNION ALL SELECT 'stand_days', to_json(t) FROM (
        SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan') FROM stand_days) t
    UNION ALL SELECT 'parcels', to_json(t) FROM (
        SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan') FROM parcels) t
    UNION ALL SELECT 'parcel_transactions', to_json(t) FROM (
        SELECT COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan')
        FROM parcel_transactions) t
), patterns AS (
    SELECT table_name, fields, count(*) AS num_rows FROM raw GROUP BY ALL
), cells AS (
    SELECT *, (fields ->> column_name)::BOOLEAN AS is_missing
    FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM patterns)
), judged AS (
    SELECT *, sum(num_rows) OVER w AS table_rows,
           sum(if(is_missing, 0, num_rows)) OVER w >= round_even(0.5::DOUBLE * sum(num_rows) OVER w, 0) AS stays
    FROM cells
    WINDOW w AS (PARTITION BY table_name, column_name)
)
SELECT table_name,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_missing), '') AS missing_columns,
       count_if(is_missing)::INT AS num_cols_missing, num_rows, num_rows / table_rows AS share,
       count_if(stays AND NOT is_missing) >= round_even(0.7::DOUBLE * count_if(stays), 0) AS is_kept
FROM judged
GROUP BY table_name, fields, num_rows, table_rows
