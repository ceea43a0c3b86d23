-- Pairs of products that at least five baskets hold.
WITH held AS (SELECT DISTINCT basket_id AS basket, product_id AS item FROM basket_lines WHERE product_id IS NOT NULL),
items AS (SELECT item, count(*) AS n FROM held GROUP BY item),
pairs AS (
    SELECT x.item AS product_a, y.item AS product_b, count(*) AS baskets
    FROM held x JOIN held y ON x.basket = y.basket AND x.item < y.item
    GROUP BY ALL
)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b
FROM pairs JOIN items a ON a.item = product_a JOIN items b ON b.item = product_b
WHERE baskets >= 5
