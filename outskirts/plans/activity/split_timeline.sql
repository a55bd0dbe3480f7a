SELECT split_name, datetime::DATE AS date, count(*) AS hits, count(DISTINCT ip) AS distinct_ips
FROM ${segment_train_test_split}
WHERE datetime IS NOT NULL
GROUP BY ALL
