WITH steps AS (
    SELECT tier, tenure_days, (sum(count(*)) OVER (PARTITION BY tier ORDER BY tenure_days DESC))::BIGINT AS at_risk,
           sum(churned)::BIGINT AS departed
    FROM members
    WHERE churned IN (0, 1) AND tenure_days >= 0
    GROUP BY tier, tenure_days
)
SELECT *, product(1 - departed / at_risk) OVER so_far AS survival,
       CASE WHEN departed < at_risk
            THEN survival * sqrt(sum(departed / (at_risk * nullif(at_risk - departed, 0))) OVER so_far) END AS std_error
FROM steps
WINDOW so_far AS (PARTITION BY tier ORDER BY tenure_days)
