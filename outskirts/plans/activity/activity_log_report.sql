WITH hours AS ${segment_hourly_activity}
SELECT count(*) AS hits, count(*) - count(cohort) AS hits_without_cohort,
       count(*) - count(datetime) AS hits_without_time, count(DISTINCT user_id) AS n_users,
       (SELECT count(*) FROM ${user_ip_spread} WHERE distinct_ips > 1) AS users_with_several_ips,
       (SELECT first(hour ORDER BY all_hits DESC, hour) FROM hours) AS busiest_hour,
       (SELECT max(all_hits) FROM hours) AS busiest_hour_hits,
       (SELECT first(hour ORDER BY all_hits, hour) FROM hours) AS quietest_hour,
       (SELECT min(all_hits) FROM hours) AS quietest_hour_hits
FROM ${clean_activity_log}
