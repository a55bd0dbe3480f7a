-- One row per day and measure. value is null unless it is finite.
SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
FROM (
    SELECT row_id, stand_id, sale_date, day_name,
           unnest(['temperature', 'rainfall', 'flyers', 'price', 'cups_sold']) AS measure,
           unnest([temperature, rainfall, flyers, price, cups_sold]) AS value
    FROM stand_days
)
