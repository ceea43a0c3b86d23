-- Each document's term counts and their TF-IDF weights.
WITH terms AS (
    SELECT doc_id, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS doc_freq
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS token FROM documents)
    GROUP BY doc_id, token
)
SELECT *, tf * ln(((SELECT count(*) FROM documents) + 1) / (doc_freq + 1)) AS weight FROM terms
