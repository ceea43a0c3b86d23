-- The 200 tokens with the highest chi-squared statistic, summed over every cell of their tables.
WITH train AS (SELECT DISTINCT ticket_id, topic, body FROM tickets WHERE topic IS NOT NULL AND ticket_id % 5 <> 0),
held AS (
    SELECT topic, token, count(DISTINCT ticket_id) AS holders
    FROM (SELECT ticket_id, topic, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS token FROM train)
    GROUP BY ALL
),
topics AS (SELECT topic, count(*) AS size FROM train GROUP BY topic),
cells AS (
    SELECT token, doc_freq, size, coalesce(holders, 0) AS observed,
           size * doc_freq / (SELECT count(*) FROM train) AS expected
    FROM (
        SELECT token, sum(holders)::BIGINT AS doc_freq, unnest((SELECT list(topic) FROM topics)) AS topic
        FROM held
        GROUP BY token
    )
    JOIN topics USING (topic)
    LEFT JOIN held USING (topic, token)
),
scored AS (
    SELECT token, doc_freq,
           coalesce(sum(pow(observed - expected, 2) * (1 / expected + 1 / nullif(size - expected, 0))), 0)
               AS chi_squared
    FROM cells
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(chi_squared, 6) DESC, token))::INTEGER AS rank, *
FROM scored
QUALIFY rank <= 200
