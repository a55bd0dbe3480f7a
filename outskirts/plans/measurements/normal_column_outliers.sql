SELECT * FROM ${sigma_outliers} WHERE measure IN (SELECT measure FROM ${normality_screen} WHERE is_normal)
