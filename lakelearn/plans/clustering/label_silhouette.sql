-- Silhouettes under squared distance, from each label's mean and variance per position.
WITH elements AS (
    SELECT vector_id, label, unnest(range(1, 33)) AS dim, unnest(features) AS x
    FROM feature_vectors
    WHERE len(features) = 32 AND len(list_filter(features, lambda x: isfinite(x))) = 32
),
labels AS (
    SELECT label, dim, count(*) AS n, IF(min(x) = max(x), min(x), avg(x)) AS mean, var_pop(x) AS variance
    FROM elements
    WHERE label IS NOT NULL
    GROUP BY ALL
),
distances AS (
    SELECT vector_id, e.label, l.label AS other, n, sum((x - mean) * (x - mean) + variance) AS distance
    FROM elements e JOIN labels l USING (dim)
    WHERE e.label IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT vector_id, label,
           max(distance * n / nullif(n - 1, 0)) FILTER (other = label) AS a,
           min(distance) FILTER (other <> label) AS b,
           first(other ORDER BY round(distance, 6), other) FILTER (other <> label) AS rival_label
    FROM distances
    GROUP BY ALL
)
SELECT vector_id, label, rival_label,
       CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END
           AS silhouette
FROM sides
