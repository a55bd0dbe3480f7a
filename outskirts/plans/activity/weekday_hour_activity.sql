SELECT weekday, hour, count(ip) AS hits FROM ${clean_activity_log} WHERE hour IS NOT NULL GROUP BY ALL
