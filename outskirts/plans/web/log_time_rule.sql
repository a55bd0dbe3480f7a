-- The instant of each time_text in timed(time_text, ...), as a UTC timestamp.
SELECT * EXCLUDE (time_text),
       CASE WHEN regexp_full_match(
                time_text, '\d\d/[A-Z][a-z][a-z]/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2} ?[+-]\d\d[0-5]\d')
             AND time_text[8:11] > '0000' AND right(time_text, 4) <= '1800'
            THEN try_strptime(left(time_text, 20), '%d/%b/%Y:%H:%M:%S')
                 - to_minutes(if(time_text[-5] = '-', -1, 1) * (60 * time_text[-4:-3]::INT + time_text[-2:]::INT))
       END AS "timestamp"
FROM timed
