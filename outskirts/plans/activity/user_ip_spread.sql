SELECT user_id, sum(n)::BIGINT AS hits, count(*) AS distinct_ips, count(*) FILTER (WHERE n <= 2) AS rare_ips,
       max(n) AS top_ip_hits, (hits - top_ip_hits) / hits AS away_share
FROM (SELECT user_id, ip, count(*) AS n FROM page_hits GROUP BY ALL)
WHERE user_id IS NOT NULL AND ip IS NOT NULL
GROUP BY user_id
