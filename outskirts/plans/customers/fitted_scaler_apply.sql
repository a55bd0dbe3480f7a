WITH ranged AS (
    SELECT *, min(COLUMNS('^[abc]$')) FILTER (WHERE is_earlier) OVER () AS "low_\0",
              max(COLUMNS('^[abc]$')) FILTER (WHERE is_earlier) OVER () AS "high_\0"
    FROM ${customer_points}
)
SELECT id AS customer_id,
       (a - low_a) / if(high_a > low_a, high_a - low_a, 1) AS scaled_frozen,
       (b - low_b) / if(high_b > low_b, high_b - low_b, 1) AS scaled_region,
       (c - low_c) / if(high_c > low_c, high_c - low_c, 1) AS scaled_delicassen,
       a NOT BETWEEN low_a AND high_a OR b NOT BETWEEN low_b AND high_b OR c NOT BETWEEN low_c AND high_c
           AS out_of_range
FROM ranged
WHERE NOT is_earlier
