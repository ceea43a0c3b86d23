-- Token counts per topic, with the topic's totals.
WITH labelled AS (SELECT DISTINCT ticket_id, topic, body FROM tickets WHERE topic IS NOT NULL),
counts AS (
    SELECT topic, token, count(*) AS n
    FROM (SELECT topic, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS token FROM labelled)
    GROUP BY ALL
)
SELECT topic, token, n, topic_tickets, (sum(n) OVER (PARTITION BY topic))::BIGINT AS topic_tokens
FROM counts JOIN (SELECT topic, count(*) AS topic_tickets FROM labelled GROUP BY topic) USING (topic)
