-- Each model's mean score and true fraud rate in ten bands of scores.
WITH verdicts AS (
    SELECT request_id, actual FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC, outcome_id DESC) = 1
),
bands AS (
    SELECT model_name, least(floor(fraud_score * 10), 9)::INTEGER AS bin, count(*) AS n,
           avg(fraud_score) AS mean_score, avg((actual = 'fraud')::INTEGER) AS positive_rate
    FROM (SELECT DISTINCT request_id, model_name, fraud_score FROM prediction_log) JOIN verdicts USING (request_id)
    WHERE actual IS NOT NULL AND isfinite(fraud_score) AND fraud_score BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT *, sum(n * abs(mean_score - positive_rate)) OVER model / sum(n) OVER model AS calibration_error
FROM bands
WINDOW model AS (PARTITION BY model_name)
