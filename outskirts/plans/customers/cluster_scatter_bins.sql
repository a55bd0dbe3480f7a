SELECT x_feature, least(floor(20 * across + 1e-9), 19)::INT AS x_bin, least(floor(20 * x + 1e-9), 19)::INT AS y_bin,
       label, count(*) AS n_rows
FROM (
    SELECT unnest(['delicassen', 'region']) AS x_feature, unnest([z, y]) AS across, x, label
    FROM ${customer_clusters}
)
GROUP BY ALL
