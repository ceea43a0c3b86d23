-- Account balances in deviations from the training mean.
WITH balances AS (
    SELECT c_custkey, IF(c_custkey % 5 = 0, 'test', 'train') AS split, IF(isfinite(c_acctbal), c_acctbal, NULL) AS x
    FROM customer
),
train AS (SELECT x FROM balances WHERE split = 'train')
SELECT c_custkey, split,
       CASE WHEN x IS NULL THEN NULL
            WHEN (SELECT count(DISTINCT x) FROM train) < 2 THEN 0
            ELSE (x - (SELECT avg(x) FROM train)) / (SELECT stddev_samp(x) FROM train) END AS z
FROM balances
