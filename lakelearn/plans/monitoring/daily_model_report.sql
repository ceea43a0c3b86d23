-- Each model's daily counts and ratios under the latest verdicts.
WITH verdicts AS (
    SELECT request_id, actual FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC, outcome_id DESC) = 1
),
answers AS (
    SELECT model_name, served_at::DATE AS served_day, predicted, actual,
           predicted IS NOT NULL AND actual IS NOT NULL AS is_judged
    FROM (SELECT DISTINCT request_id, model_name, served_at, predicted FROM prediction_log)
    LEFT JOIN verdicts USING (request_id)
)
SELECT model_name, served_day, count(*) AS requests, count(*) FILTER (predicted IS NULL) AS failed,
       count(*) FILTER (is_judged) AS judged, count(*) FILTER (predicted = actual) AS correct,
       avg((predicted = actual)::INTEGER) AS accuracy,
       avg((predicted = actual)::INTEGER) FILTER (predicted = 'fraud') AS fraud_precision,
       avg((predicted = actual)::INTEGER) FILTER (actual = 'fraud') AS fraud_recall
FROM answers
GROUP BY ALL
