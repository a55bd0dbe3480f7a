SELECT * FROM page_hits LEFT JOIN cohorts ON cohort_id = id
