-- The ten vectors with the highest cosine to each probe, summed position by position.
WITH probes AS (
    SELECT probe_id, unnest(range(1, 33)) AS dim, unnest(features) AS p
    FROM probe_vectors
    WHERE len(features) = 32 AND len(list_filter(features, lambda x: isfinite(x))) = 32
),
elements AS (
    SELECT vector_id, label, unnest(range(1, 33)) AS dim, unnest(features) AS x
    FROM feature_vectors
    WHERE len(features) = 32 AND len(list_filter(features, lambda x: isfinite(x))) = 32
),
cosines AS (
    SELECT probe_id, vector_id, sum(p * x) / sqrt(sum(p * p)) / sqrt(sum(x * x)) AS similarity
    FROM probes JOIN elements USING (dim)
    GROUP BY ALL
    HAVING bool_or(p <> 0) AND bool_or(x <> 0)
)
SELECT probe_id,
       (row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 6) DESC, vector_id))::INTEGER AS rank,
       vector_id, similarity
FROM cosines
QUALIFY rank <= 10
