-- The population stability index of each model's scores against its month before.
WITH scores AS (
    SELECT DISTINCT request_id, model_name, date_trunc('month', served_at)::DATE AS month_start, fraud_score
    FROM prediction_log
    WHERE isfinite(fraud_score) AND fraud_score BETWEEN 0 AND 1
),
bands AS (
    SELECT model_name, month_start, bin, count(*) AS n, avg(fraud_score) AS mean_score,
           (count(*) FILTER (least(floor(fraud_score * 10), 9) = bin) + 0.5) / (count(*) + 5) AS p
    FROM (SELECT *, unnest(range(10)) AS bin FROM scores)
    GROUP BY model_name, month_start, bin
)
SELECT model_name, month_start, n, any_value(mean_score) AS mean_score, sum((p - q) * ln(p / q)) AS stability_index
FROM (SELECT *, lag(p) OVER (PARTITION BY model_name, bin ORDER BY month_start) AS q FROM bands)
GROUP BY ALL
