WITH features AS (SELECT *, 0 AS part FROM ${customer_points}),
scaled AS ${scaling_rule}
SELECT p.id AS customer_id,
       min(sqrt(pow(p.x - q.x, 2) + pow(p.y - q.y, 2) + pow(p.z - q.z, 2)), 20)[20] AS neighbour_distance,
       coalesce(neighbour_distance <= 0.1 + 1e-9, false) AS is_core
FROM scaled p JOIN scaled q USING (part)
GROUP BY p.id
