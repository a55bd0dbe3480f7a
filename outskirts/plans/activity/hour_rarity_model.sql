WITH slots AS (
    SELECT dayname(DATE '2024-01-01' + (slot // 24)::INT) AS weekday, (slot % 24)::INT AS hour
    FROM range(168) week(slot)
), counts AS (
    SELECT weekday, hour, count(*) FILTER (WHERE split_name = 'train') AS train_hits,
           count(*) FILTER (WHERE split_name = 'test') AS test_hits
    FROM slots LEFT JOIN ${segment_train_test_split} ON weekday = dayname(datetime) AND hour = hour(datetime)
    GROUP BY ALL
)
SELECT *, (train_hits + 1) / (sum(train_hits) OVER () + 168) AS probability, -ln(probability) AS surprise
FROM counts
