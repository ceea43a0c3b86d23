-- The nearest class mean of every unlabelled vector that is valid.
WITH elements AS (
    SELECT vector_id, label, unnest(range(1, 33)) AS dim, unnest(features) AS x
    FROM feature_vectors
    WHERE len(features) = 32 AND len(list_filter(features, lambda x: isfinite(x))) = 32
),
means AS (SELECT label, dim, avg(x) AS x FROM elements WHERE label IS NOT NULL GROUP BY ALL),
nearest AS (
    SELECT vector_id, m.label AS predicted, sum((e.x - m.x) * (e.x - m.x)) AS distance
    FROM elements e JOIN means m USING (dim)
    WHERE e.label IS NULL
    GROUP BY vector_id, m.label
    QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY round(distance, 6), predicted) = 1
)
SELECT vector_id, vector_id IN (SELECT vector_id FROM elements) AS valid, predicted, distance
FROM feature_vectors LEFT JOIN nearest USING (vector_id)
WHERE label IS NULL
