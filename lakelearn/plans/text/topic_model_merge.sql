-- Token counts per topic, counted in full without and with the corrections.
WITH latest AS (
    SELECT * FROM topic_corrections
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY corrected_at DESC, correction_id DESC) = 1
),
occurrences AS (
    SELECT t.topic AS original, IF(c.ticket_id IS NULL, t.topic, c.topic) AS corrected,
           unnest(regexp_extract_all(lower(body), '\p{L}+')) AS token
    FROM (SELECT DISTINCT ticket_id, topic, body FROM tickets) t LEFT JOIN latest c ON c.ticket_id = t.ticket_id
),
counts AS (
    SELECT topic, token, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after
    FROM (SELECT original AS topic, token, count(*) AS n FROM occurrences GROUP BY ALL) b
    FULL JOIN (SELECT corrected AS topic, token, count(*) AS n FROM occurrences GROUP BY ALL) a USING (topic, token)
)
SELECT *, CASE WHEN n_before = 0 THEN 'insert' WHEN n_after = 0 THEN 'delete'
               WHEN n_before = n_after THEN 'keep' ELSE 'update' END AS action
FROM counts
WHERE topic IS NOT NULL
