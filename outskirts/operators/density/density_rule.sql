-- DBSCAN of features(part, id, a, b, c, eps, min_samples), by comparing all pairs of distinct points.
WITH RECURSIVE scaled AS MATERIALIZED ${scaling_rule},
spots AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY part, min(id)) AS spot, part, x, y, z, eps, min_samples, count(*) AS weight
    FROM scaled
    GROUP BY part, x, y, z, eps, min_samples
), neighbours AS MATERIALIZED (
    SELECT p.spot, q.spot AS other
    FROM spots p JOIN spots q USING (part)
    WHERE sqrt((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) + (p.z - q.z) * (p.z - q.z)) <= p.eps + 1e-9
), core AS MATERIALIZED (
    SELECT neighbours.spot
    FROM neighbours JOIN spots ON spots.spot = other
    GROUP BY neighbours.spot, min_samples
    HAVING sum(weight) >= min_samples
), core_links AS MATERIALIZED (
    SELECT * FROM neighbours WHERE spot IN (FROM core) AND other IN (FROM core)
), lowest AS MATERIALIZED (
    SELECT spot, min(other) AS leader FROM core_links GROUP BY spot
), leader_links AS MATERIALIZED (
    SELECT DISTINCT p.leader, q.leader AS other
    FROM core_links JOIN lowest p USING (spot) JOIN lowest q ON q.spot = core_links.other
), reachable AS (
    SELECT leader, other FROM leader_links
    UNION
    SELECT reachable.leader, hop.other FROM reachable JOIN leader_links hop ON hop.leader = reachable.other
), clusters AS (
    SELECT spot, dense_rank() OVER (PARTITION BY part ORDER BY root) - 1 AS label
    FROM (SELECT leader, min(other) AS root FROM reachable GROUP BY leader)
    JOIN lowest USING (leader) JOIN spots USING (spot)
), labels AS (
    SELECT neighbours.spot, min(label) AS label
    FROM neighbours JOIN clusters ON clusters.spot = other
    GROUP BY neighbours.spot
)
SELECT scaled.*, spot IN (FROM core) AS is_core, coalesce(label, -1)::INT AS label
FROM scaled JOIN spots USING (part, x, y, z) LEFT JOIN labels USING (spot)
