SELECT page_hits.*, id, name AS cohort,
       CASE WHEN regexp_full_match(hit_date, '\d{4}-\d\d-\d\d') AND hit_date >= '0001'
             AND regexp_full_match(hit_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(hit_date || ' ' || hit_time AS TIMESTAMP) END AS "datetime",
       year("datetime")::INT AS "year", month("datetime")::INT AS "month", day("datetime")::INT AS "day",
       hour("datetime")::INT AS "hour", dayname("datetime") AS weekday,
       coalesce(regexp_matches(name, 'Ada|Bayes|Curie|Darden|Easley|florence'), false) AS is_data_science
FROM page_hits LEFT JOIN cohorts ON cohort_id = id
