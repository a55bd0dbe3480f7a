-- The summary of labelled(names, a, b, c, label) for the population, the first cluster and the noise.
WITH observed AS (
    SELECT segment, measure,
           CASE WHEN segment = 'population' OR label = if(segment = 'inliers', 0, -1) THEN value END AS value
    FROM (
        SELECT *, unnest(['population', 'inliers', 'outliers']) AS segment
        FROM (SELECT label, unnest(names) AS measure, unnest([a, b, c])::DOUBLE AS value FROM labelled)
    )
)
SELECT * RENAME (measure AS feature) FROM ${summary_rule}
