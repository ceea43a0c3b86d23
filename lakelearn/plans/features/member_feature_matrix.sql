-- Standardized measures, then indicators of the common tiers and districts.
WITH everyone AS (
    SELECT *, IF(churned IN (0, 1), IF(member_id % 5 = 0, 'test', 'train'), 'score') AS split FROM members
),
measures AS (
    SELECT member_id, split, position, IF(isfinite(x), x, NULL) AS x
    FROM (
        SELECT member_id, split, unnest(range(7)) AS position,
               unnest([age, tenure_days, visits, late_payments, mean_spend, distance_km, fee_rate]::DOUBLE[]) AS x
        FROM everyone
    )
),
scales AS (
    SELECT position, avg(x) AS mean, IF(count(DISTINCT x) > 1, stddev_samp(x), NULL) AS deviation
    FROM measures
    WHERE split = 'train'
    GROUP BY position
),
categories AS (SELECT member_id, split, unnest([7, 8]) AS position, unnest([tier, district]) AS value FROM everyone),
common AS (
    SELECT position, value AS category
    FROM categories
    WHERE split = 'train' AND value IS NOT NULL
    GROUP BY ALL
    HAVING 100 * count(*) >= (SELECT count(*) FROM everyone WHERE split = 'train')
),
elements AS (
    SELECT member_id, split, position, '' AS category, coalesce((x - mean) / deviation, 0) AS element
    FROM measures LEFT JOIN scales USING (position)
    UNION ALL
    SELECT member_id, split, position, category, IF(value = category, 1, 0) FROM categories JOIN common USING (position)
)
SELECT member_id, split, list(element ORDER BY position, category) AS features FROM elements GROUP BY ALL
