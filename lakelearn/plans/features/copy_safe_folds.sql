-- Folds in which documents with the same tokens stay together.
WITH grouped AS (
    SELECT doc_id, min(doc_id) OVER copies AS group_id, count(*) OVER copies AS group_size
    FROM documents
    WINDOW copies AS (PARTITION BY regexp_extract_all(lower(coalesce(text, '')), '\p{L}+'))
)
SELECT *, ((group_id % 5 + 5) % 5)::INTEGER AS fold FROM grouped
