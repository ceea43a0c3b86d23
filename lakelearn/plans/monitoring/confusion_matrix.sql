-- Every cell of each model's matrix of verdicts and predictions.
WITH verdicts AS (
    SELECT request_id, actual FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC, outcome_id DESC) = 1
),
judged AS (
    SELECT model_name, actual, predicted
    FROM (SELECT DISTINCT request_id, model_name, predicted FROM prediction_log) JOIN verdicts USING (request_id)
    WHERE predicted IS NOT NULL AND actual IS NOT NULL
),
classes AS (SELECT model_name, actual AS class_name FROM judged UNION SELECT model_name, predicted FROM judged),
cells AS (
    SELECT model_name, a.class_name AS actual, p.class_name AS predicted
    FROM classes a JOIN classes p USING (model_name)
)
SELECT model_name, actual, predicted, coalesce(counted, 0) AS n,
       coalesce(counted, 0) / sum(counted) OVER (PARTITION BY model_name, actual) AS share
FROM cells LEFT JOIN (SELECT *, count(*) AS counted FROM judged GROUP BY ALL) USING (model_name, actual, predicted)
