SELECT *, if(pct_b > 1, 'above', 'below') AS side FROM ${user_bands} WHERE pct_b NOT BETWEEN 0 AND 1
