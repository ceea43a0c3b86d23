-- The likeliest topic of every unlabelled ticket.
WITH examples AS (SELECT DISTINCT ticket_id AS id, topic AS label, body AS text, received_at FROM tickets),
test AS (SELECT 0 AS trial, id FROM examples WHERE label IS NULL),
train AS (SELECT 0 AS trial, id FROM examples WHERE label IS NOT NULL),
terms AS (
    SELECT id, label, token, count(*) AS tf
    FROM (SELECT id, label, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS token FROM examples)
    GROUP BY ALL
),
counts AS (SELECT trial, label, token, sum(tf) AS n FROM train JOIN terms USING (id) GROUP BY ALL),
vocabulary AS (SELECT DISTINCT trial, token FROM counts),
classes AS (
    SELECT trial, label, ln(size / sum(size) OVER (PARTITION BY trial)) AS log_prior,
           (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.trial = s.trial AND c.label = s.label) AS tokens,
           (SELECT count(*) FROM vocabulary v WHERE v.trial = s.trial) AS v
    FROM (SELECT trial, label, count(*) AS size FROM train JOIN examples USING (id) GROUP BY ALL) s
),
known AS (SELECT trial, id, token, tf FROM test JOIN terms USING (id) JOIN vocabulary USING (trial, token)),
scores AS (
    SELECT trial, id, alpha, label, coalesce(sum(tf), 0) AS known_tokens,
           any_value(log_prior) + coalesce(sum(tf * ln((coalesce(n, 0) + alpha) / (tokens + alpha * v))), 0) AS score
    FROM test
    JOIN (SELECT *, unnest([1]::DOUBLE[]) AS alpha FROM classes) USING (trial)
    LEFT JOIN known USING (trial, id)
    LEFT JOIN counts USING (trial, label, token)
    GROUP BY trial, id, alpha, label
),
winners AS (
    SELECT trial, id, alpha, label AS predicted, score AS best_score
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY trial, id, alpha ORDER BY round(score, 6) DESC, label) = 1
)
SELECT id AS ticket_id, received_at::DATE AS received_day, predicted,
       1 / sum(exp(score - best_score)) AS probability, known_tokens::BIGINT AS known_tokens
FROM winners JOIN scores USING (id) JOIN examples USING (id)
GROUP BY ALL
