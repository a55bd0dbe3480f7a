WITH features AS (
    SELECT *, unnest(range(6)) AS part, unnest([0.05, 0.05, 0.1, 0.1, 0.2, 0.2])::DOUBLE AS eps,
           unnest([5, 20, 5, 20, 5, 20]) AS min_samples
    FROM ${customer_points}
)
SELECT eps, min_samples, max(label) + 1 AS n_clusters, count(*) FILTER (WHERE is_core) AS n_core,
       count(*) FILTER (WHERE NOT is_core AND label >= 0) AS n_border, count(*) FILTER (WHERE label = -1) AS n_noise
FROM ${density_rule}
GROUP BY eps, min_samples
