WITH requests AS ${clean_requests},
filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM requests) ON COLUMNS(*) INTO NAME column_name VALUE n_non_null),
layout(position, column_name, data_type) AS (VALUES
    (1, 'timestamp', 'timestamp'), (2, 'ip', 'string'), (3, 'request_method', 'string'), (4, 'status', 'int'),
    (5, 'size', 'bigint'), (6, 'destination', 'string'), (7, 'request_agent', 'string'), (8, 'size_mb', 'double'))
SELECT column_name, position, data_type, n_non_null, (SELECT count(*) FROM requests) - n_non_null AS n_null,
       (SELECT count(*) FROM requests) AS total_rows, 8 AS total_columns
FROM layout JOIN filled USING (column_name)
