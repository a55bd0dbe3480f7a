SELECT hit_date, count(*) AS hits, rank() OVER (ORDER BY count(*) DESC)::INT AS hits_rank
FROM ${clean_activity_log}
WHERE is_data_science AND hit_date IS NOT NULL
GROUP BY hit_date
