-- Each model's catches and false alarms at every score that it gave.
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
           count(*) FILTER (positive) OVER model AS positives, count(*) FILTER (NOT positive) OVER model AS negatives
    FROM scored
    WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT DISTINCT model_name, score AS threshold, tp, fp, tp / (tp + fp) AS "precision",
       tp / nullif(positives, 0) AS recall, fp / nullif(negatives, 0) AS false_positive_rate
FROM running
