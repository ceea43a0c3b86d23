-- Accuracy and macro F1 of each fold, with a model counted separately for it.
WITH examples AS (
    SELECT doc_id AS id, lang AS label, text, (doc_id % 5 + 5) % 5 AS fold FROM documents WHERE lang IS NOT NULL
),
test AS (SELECT fold AS trial, id FROM examples),
train AS (SELECT trial, id FROM examples JOIN (SELECT DISTINCT trial FROM test) ON trial <> fold),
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
),
answers AS (SELECT fold, label, predicted FROM winners JOIN examples USING (id)),
per_class AS (
    SELECT fold, count(*) FILTER (label = name) AS support, count(*) FILTER (predicted = name) AS n_predicted,
           count(*) FILTER (label = name AND predicted = name) AS hits
    FROM answers JOIN (SELECT fold, label AS name FROM answers UNION SELECT fold, predicted FROM answers) USING (fold)
    GROUP BY fold, name
)
SELECT fold::INTEGER AS fold, sum(support)::BIGINT AS n_test, sum(hits)::BIGINT AS correct,
       sum(hits) / sum(support) AS accuracy, avg(2 * hits / (support + n_predicted)) AS macro_f1
FROM per_class
GROUP BY fold
