-- The nearest training class mean of every held-out embedding.
WITH examples AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
means AS (
    SELECT label, dim, avg(x) AS x
    FROM (SELECT label, unnest(range(64)) AS dim, unnest(vector) AS x FROM examples WHERE vec_id % 5 <> 0)
    GROUP BY ALL
),
distances AS (
    SELECT vec_id, t.label AS actual, m.label AS predicted, sum((t.x - m.x) * (t.x - m.x)) AS distance
    FROM (SELECT vec_id, label, unnest(range(64)) AS dim, unnest(vector) AS x FROM examples WHERE vec_id % 5 = 0) t
    JOIN means m USING (dim)
    GROUP BY ALL
)
SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY round(distance, 6), predicted) = 1
