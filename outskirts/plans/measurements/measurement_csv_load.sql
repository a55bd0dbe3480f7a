WITH present AS (
    UNPIVOT (SELECT count(nullif(nullif(replace(COLUMNS(*)::VARCHAR, 'nan', 'NaN'), ''), 'NaN')) FROM stand_days)
    ON COLUMNS(*) INTO NAME column_name VALUE n_present
), layout(position, column_name, kind) AS (VALUES
    (1, 'row_id', 'integer'), (2, 'stand_id', 'integer'), (3, 'sale_date', 'date'), (4, 'day_name', 'text'),
    (5, 'temperature', 'float'), (6, 'rainfall', 'float'), (7, 'flyers', 'integer'), (8, 'price', 'float'),
    (9, 'cups_sold', 'integer'))
SELECT column_name, position, if(n_present = 0, 'text', kind) AS inferred_kind, n_present,
       (SELECT count(*) FROM stand_days) - n_present AS n_missing
FROM layout JOIN present USING (column_name)
