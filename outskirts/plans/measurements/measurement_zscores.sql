SELECT row_id,
       max(z) FILTER (WHERE measure = 'temperature') AS z_temperature,
       max(z) FILTER (WHERE measure = 'rainfall') AS z_rainfall,
       max(z) FILTER (WHERE measure = 'flyers') AS z_flyers,
       max(z) FILTER (WHERE measure = 'price') AS z_price,
       max(z) FILTER (WHERE measure = 'cups_sold') AS z_cups_sold
FROM ${measurement_cell_zscores}
GROUP BY row_id
