WITH sizes AS (SELECT ip, size FROM ${clean_requests} WHERE size IS NOT NULL),
spreads AS (
    SELECT ip, stddev_samp(size) * pow(count(*), -0.2) AS bandwidth, min(size) AS low, max(size) AS high
    FROM sizes
    GROUP BY ip
    HAVING low < high
), heights AS (
    SELECT ip, point_index, bandwidth, size_point,
           avg(exp(-pow((size_point - size) / bandwidth, 2) / 2)) / sqrt(2 * pi()) AS height
    FROM (
        SELECT ip, step::INT AS point_index, bandwidth,
               low - 2 * bandwidth + step * (high - low + 4 * bandwidth) / 99 AS size_point
        FROM (SELECT *, unnest(range(100)) AS step FROM spreads)
    ) JOIN sizes USING (ip)
    GROUP BY ALL
)
SELECT * EXCLUDE (height), if(height < 1e-12, 0, height / bandwidth) AS density FROM heights
