-- Each topic's twenty tokens with the highest mean TF-IDF weight.
WITH labelled AS (SELECT DISTINCT ticket_id, topic, body FROM tickets WHERE topic IS NOT NULL),
weights AS (
    SELECT topic, token,
           count(*) / sum(count(*)) OVER (PARTITION BY ticket_id)
               * ln(((SELECT count(*) FROM labelled) + 1) / (count(*) OVER (PARTITION BY token) + 1)) AS weight
    FROM (SELECT ticket_id, topic, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS token FROM labelled)
    GROUP BY ticket_id, topic, token
),
scores AS (
    SELECT topic, token, sum(weight) / any_value(size) AS score
    FROM weights JOIN (SELECT topic, count(*) AS size FROM labelled GROUP BY topic) USING (topic)
    GROUP BY topic, token
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY round(score, 9) DESC, token))::INTEGER AS rank,
       token, score
FROM scores
QUALIFY rank <= 20
