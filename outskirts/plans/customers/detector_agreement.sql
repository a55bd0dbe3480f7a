WITH spends AS (
    SELECT id, label, value, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3,
           CASE WHEN min(value) OVER w < max(value) OVER w
                THEN (value - avg(value) OVER w) / stddev_pop(value) OVER w ELSE 0 END AS z
    FROM (
        SELECT id, label, unnest(['frozen', 'delicassen']) AS measure, unnest([a, c]) AS value
        FROM ${customer_clusters}
    )
    WINDOW w AS (PARTITION BY measure)
)
SELECT id AS customer_id, bool_or(value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS by_iqr,
       bool_or(abs(z) + 1e-9 >= 3) AS by_sigma, bool_or(label = -1) AS by_density,
       by_iqr::INT + by_sigma::INT + by_density::INT AS votes
FROM spends
GROUP BY id
HAVING votes > 0
