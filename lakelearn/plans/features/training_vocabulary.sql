-- The numbered tokens of at least two training tickets.
WITH occurrences AS (
    SELECT ticket_id, ticket_id % 5 = 0 AS held_out, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS token
    FROM (SELECT DISTINCT ticket_id, body FROM tickets)
),
counts AS (
    SELECT token, count(DISTINCT ticket_id) FILTER (NOT held_out) AS doc_freq,
           count(*) FILTER (NOT held_out) AS occurrences, count(*) FILTER (held_out) AS held_out_occurrences
    FROM occurrences
    GROUP BY token
)
SELECT token, row_number() OVER (ORDER BY occurrences DESC, token) - 1 AS token_index,
       doc_freq, occurrences, held_out_occurrences
FROM counts
WHERE doc_freq >= 2
