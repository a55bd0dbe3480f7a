SELECT *, if(abs(z) + 1e-9 >= 3, 3, 2) AS sigma_level FROM ${measurement_cell_zscores} WHERE abs(z) + 1e-9 >= 2
