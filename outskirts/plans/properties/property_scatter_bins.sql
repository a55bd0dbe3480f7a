SELECT x_feature, least(floor(20 * across + 1e-9), 19)::INT AS x_bin, least(floor(20 * z + 1e-9), 19)::INT AS y_bin,
       label, count(*) AS n_rows
FROM (SELECT unnest(['bedrooms', 'square_feet']) AS x_feature, unnest([x, y]) AS across, z, label FROM ${sale_clusters})
GROUP BY ALL
