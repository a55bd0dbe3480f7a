-- Min-max scaling of features(part, id, a, b, c, ...) within each part.
SELECT *,
       coalesce((a - min(a) OVER w) / nullif(max(a) OVER w - min(a) OVER w, 0), 0) AS x,
       coalesce((b - min(b) OVER w) / nullif(max(b) OVER w - min(b) OVER w, 0), 0) AS y,
       coalesce((c - min(c) OVER w) / nullif(max(c) OVER w - min(c) OVER w, 0), 0) AS z
FROM features
WINDOW w AS (PARTITION BY part)
