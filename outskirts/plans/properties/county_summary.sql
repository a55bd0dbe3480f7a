SELECT CASE fips WHEN 6037 THEN 'Los_Angeles' WHEN 6059 THEN 'Orange' ELSE 'Ventura' END AS county,
       count(*) AS n_parcels, count(*) FILTER (WHERE fips IS NULL OR isnan(fips)) AS n_without_fips,
       avg(taxvaluedollarcnt) FILTER (WHERE isfinite(taxvaluedollarcnt)) AS mean_tax_value
FROM parcels
GROUP BY county
