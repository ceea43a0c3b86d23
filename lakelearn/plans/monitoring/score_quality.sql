-- Each model's ROC area, average precision and Brier score.
WITH verdicts AS (
    SELECT request_id, actual FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC, outcome_id DESC) = 1
),
scored AS (
    SELECT model_name, fraud_score AS score, actual = 'fraud' AS positive
    FROM (SELECT DISTINCT request_id, model_name, fraud_score FROM prediction_log) JOIN verdicts USING (request_id)
    WHERE actual IS NOT NULL AND isfinite(fraud_score) AND fraud_score BETWEEN 0 AND 1
),
running AS (
    SELECT *, count(*) FILTER (positive) OVER above AS tp, count(*) FILTER (NOT positive) OVER above AS fp,
           count(*) FILTER (positive) OVER model AS positives, count(*) FILTER (NOT positive) OVER model AS negatives,
           count(*) FILTER (NOT positive) OVER (PARTITION BY model_name, score) AS tied
    FROM scored
    WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, positives, negatives,
       avg((negatives - fp + tied / 2) / nullif(negatives, 0)) FILTER (positive) AS roc_auc,
       avg(tp / (tp + fp)) FILTER (positive) AS average_precision,
       avg(pow(score - positive::INTEGER, 2)) AS brier
FROM running
GROUP BY model_name, positives, negatives
