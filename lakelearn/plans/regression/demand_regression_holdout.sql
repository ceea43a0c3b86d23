-- Each product's line of quantity on price, and its error on held-out baskets.
WITH sales AS (
    SELECT DISTINCT basket_id, line_no, product_id, unit_price AS x, quantity AS y
    FROM basket_lines
    WHERE product_id IS NOT NULL AND quantity > 0 AND isfinite(unit_price)
),
lines AS (
    SELECT product_id, count(*) AS n_train, avg(y) AS mean,
           IF(min(x) < max(x), regr_slope(y, x), 0) AS slope,
           IF(min(x) < max(x), regr_intercept(y, x), avg(y)) AS intercept
    FROM sales
    WHERE basket_id % 5 <> 0
    GROUP BY product_id
)
SELECT product_id, n_train, count(y) AS n_test, slope, intercept,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse, sqrt(avg(pow(y - mean, 2))) AS baseline_rmse
FROM lines LEFT JOIN (SELECT * FROM sales WHERE basket_id % 5 = 0) USING (product_id)
GROUP BY ALL
