-- Each supplier's least-squares line of extended price on quantity.
WITH points AS (
    SELECT l_suppkey, l_quantity AS x, l_extendedprice AS y
    FROM lineitem
    WHERE isfinite(l_quantity) AND isfinite(l_extendedprice)
)
SELECT l_suppkey, count(*) AS n,
       IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       IF(min(x) < max(x), IF(min(y) = max(y), 1, regr_r2(y, x)), NULL) AS r2
FROM points
GROUP BY l_suppkey
