WITH observed AS (
    SELECT 0 AS segment, unnest(['size', 'size_mb']) AS measure, unnest([size::DOUBLE, size_mb]) AS value
    FROM ${clean_requests}
)
SELECT * EXCLUDE (segment) FROM ${summary_rule}
