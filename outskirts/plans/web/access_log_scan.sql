WITH matched AS (
    SELECT line_id, unnest(regexp_extract(
        line,
        '(?s)^([^ ]+) [^ ]+ [^ ]+ \[([^\[\]]*)\] "([^"]*)" (\d{3}) (\d{1,18}|-) "([^"]*)" "([^"]*)"(?: .*)?$',
        ['ip', 'time_text', 'request', 'status', 'size', 'referrer', 'agent']))
    FROM access_log_lines
), timed AS (SELECT * FROM matched WHERE ip != '')
SELECT line_id, ip, "timestamp", nullif(request, '-') AS request_method, try_cast(status AS INT) AS status,
       try_cast(nullif(size, '-') AS BIGINT) AS size, nullif(referrer, '-') AS destination,
       nullif(agent, '-') AS request_agent, ip IS NULL AS is_malformed
FROM access_log_lines LEFT JOIN ${log_time_rule} USING (line_id)
