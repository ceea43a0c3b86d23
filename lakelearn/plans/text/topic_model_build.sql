-- The naive Bayes topic model. The empty token stands for those that a topic lacks.
WITH labelled AS (SELECT DISTINCT ticket_id, topic, body FROM tickets WHERE topic IS NOT NULL),
counts AS (
    SELECT topic, token, count(*) AS n
    FROM (SELECT topic, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS token FROM labelled)
    GROUP BY ALL
),
topics AS (SELECT topic, ln(count(*) / (SELECT count(*) FROM labelled)) AS log_prior FROM labelled GROUP BY topic)
SELECT topic, token, n,
       ln((n + 1) / (sum(n) OVER (PARTITION BY topic) + (SELECT nullif(count(DISTINCT token), 0) FROM counts)))
           AS log_likelihood,
       log_prior
FROM (SELECT * FROM counts UNION ALL SELECT topic, '', 0 FROM topics) JOIN topics USING (topic)
