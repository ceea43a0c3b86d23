-- Each model's daily answers against the first verdict within a week.
WITH answers AS (
    SELECT DISTINCT request_id, model_name, served_at, predicted FROM prediction_log WHERE predicted IS NOT NULL
),
matched AS (
    SELECT model_name, served_at::DATE AS served_day, coalesce(actual, 'unjudged') AS actual, predicted
    FROM answers p
    LEFT JOIN outcomes o
        ON o.request_id = p.request_id AND o.actual IS NOT NULL
        AND observed_at BETWEEN served_at AND served_at + INTERVAL 168 HOUR
    QUALIFY row_number() OVER (PARTITION BY p.request_id, model_name ORDER BY observed_at, outcome_id) = 1
)
SELECT *, count(*) AS n FROM matched GROUP BY ALL
