WITH log AS (
    SELECT DISTINCT request_id, model_name, predicted FROM prediction_log
), verdicts AS (
    SELECT request_id, actual FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC, outcome_id DESC) = 1
), models AS (
    SELECT model_name, first(model_name) OVER (ORDER BY count(predicted) DESC, model_name) AS baseline
    FROM log GROUP BY model_name
), judged AS (
    SELECT request_id, model_name, (predicted = actual)::INT AS hit FROM log JOIN verdicts USING (request_id)
    WHERE predicted IS NOT NULL AND actual IS NOT NULL
), paired AS (
    SELECT a.model_name, b.model_name AS baseline, a.hit, b.hit AS baseline_hit FROM judged a JOIN judged b USING (request_id)
), counts AS (
    SELECT model_name, baseline, count(hit) AS n, count(*) FILTER (hit > baseline_hit) AS wins,
           count(*) FILTER (hit < baseline_hit) AS losses, avg(hit) AS accuracy, avg(baseline_hit) AS baseline_accuracy,
           pow(wins - losses, 2) / greatest(wins + losses, 1) AS statistic
    FROM models LEFT JOIN paired USING (model_name, baseline)
    WHERE model_name <> baseline
    GROUP BY model_name, baseline
)
-- One minus the series of the lower incomplete gamma function.
SELECT *, CASE WHEN statistic > 100 THEN 0 ELSE 1 - list_sum(
    [pow(statistic / 2, k + 0.5) * exp(-statistic / 2 - lgamma(k + 1.5)) FOR k IN range(150)]
) END AS p_value
FROM counts
