WITH centred AS (SELECT *, value - avg(value) OVER (PARTITION BY measure) AS d FROM ${measurement_cells})
SELECT measure, count(value) AS n,
       CASE WHEN min(value) < max(value) THEN avg(pow(d, 3)) / pow(avg(d * d), 1.5) END AS skewness,
       CASE WHEN min(value) < max(value) THEN avg(pow(d, 4)) / pow(avg(d * d), 2) - 3 END AS excess_kurtosis,
       n / 6 * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4) AS jarque_bera,
       coalesce(jarque_bera <= 5.991, false) AS is_normal
FROM centred
GROUP BY measure
