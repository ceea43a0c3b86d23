-- Each product's weekly price mean and deviation over the lines that came in time.
WITH lines AS (
    SELECT DISTINCT basket_id, line_no, product_id, unit_price, date_trunc('week', sold_at)::DATE AS week_start,
           received_at > sold_at + INTERVAL 24 HOUR AS is_late
    FROM basket_lines
    WHERE product_id IS NOT NULL AND sold_at IS NOT NULL AND isfinite(unit_price)
)
SELECT product_id, week_start, count(*) FILTER (NOT is_late) AS n, count(*) FILTER (is_late) AS late,
       avg(unit_price) FILTER (NOT is_late) AS mean_price, stddev_samp(unit_price) FILTER (NOT is_late) AS stddev_price
FROM lines
GROUP BY ALL
