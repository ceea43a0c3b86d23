-- Precision, recall and F1 per model and class.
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
counts AS (
    SELECT model_name, class_name,
           count(*) FILTER (actual = class_name) AS support,
           count(*) FILTER (predicted = class_name) AS n_predicted,
           count(*) FILTER (actual = class_name AND predicted = class_name) AS hits
    FROM classes JOIN judged USING (model_name)
    GROUP BY ALL
),
ratios AS (
    SELECT *, IF(n_predicted = 0, 0, hits / n_predicted) AS "precision", IF(support = 0, 0, hits / support) AS recall,
           2 * hits / (support + n_predicted) AS f1
    FROM counts
)
SELECT *, avg(f1) OVER model AS macro_f1, sum(f1 * support) OVER model / sum(support) OVER model AS weighted_f1
FROM ratios
WINDOW model AS (PARTITION BY model_name)
