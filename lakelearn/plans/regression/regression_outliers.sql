-- Till lines more than four deviations off their category's line of quantity on discount.
WITH sales AS (
    SELECT DISTINCT basket_id, line_no, category, quantity, 1 - unit_price / list_price AS discount
    FROM basket_lines JOIN products USING (product_id)
    WHERE quantity > 0 AND category IS NOT NULL AND isfinite(list_price)
      AND isfinite(unit_price) AND unit_price > 0 AND unit_price <= list_price
),
lines AS (
    SELECT category, avg(discount) AS mean_discount, avg(quantity) AS mean_quantity,
           IF(max(discount) - min(discount) < 1e-9, 0, regr_slope(quantity, discount)) AS slope
    FROM sales
    GROUP BY category
),
fitted AS (
    SELECT *, sqrt(avg(pow(quantity - expected, 2)) OVER (PARTITION BY category)) AS s
    FROM (
        SELECT *, mean_quantity + slope * (discount - mean_discount) AS expected FROM sales JOIN lines USING (category)
    )
)
SELECT basket_id, line_no, category, quantity, expected, (quantity - expected) / s AS z
FROM fitted
WHERE s >= 1e-6 AND abs(quantity - expected) > 4 * s
