SELECT row_id, measure, value FROM ${measurement_cells} WHERE value IS NOT NULL
