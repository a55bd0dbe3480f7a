SELECT row_id, datetime, user_id, ip, row_number() OVER (ORDER BY row_id) AS position,
       if(position <= round_even(0.7::DOUBLE * count(*) OVER (), 0), 'train', 'test') AS split_name
FROM ${clean_activity_log}
WHERE is_data_science
