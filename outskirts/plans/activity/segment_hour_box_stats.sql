WITH hits AS (
    SELECT weekday, cohort, hour, quantile_cont(hour, 0.25) OVER box AS q1,
           quantile_cont(hour, 0.5) OVER box AS median, quantile_cont(hour, 0.75) OVER box AS q3,
           hour BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM ${clean_activity_log}
    WHERE is_data_science AND hour IS NOT NULL
    WINDOW box AS (PARTITION BY weekday, cohort)
)
SELECT weekday, cohort, count(*) AS n, q1, median, q3, min(hour) FILTER (WHERE inside) AS whisker_low,
       max(hour) FILTER (WHERE inside) AS whisker_high, count(*) FILTER (WHERE NOT inside) AS fliers
FROM hits
GROUP BY ALL
