-- Product pair rules within each store.
WITH held AS (SELECT DISTINCT store_id, basket_id, product_id AS item FROM basket_lines WHERE product_id IS NOT NULL),
stores AS (SELECT store_id, count(DISTINCT basket_id) AS total FROM held GROUP BY ALL),
items AS (SELECT store_id, item, count(*) AS n FROM held GROUP BY ALL),
pairs AS (
    SELECT store_id, x.item AS antecedent, y.item AS consequent, count(*) AS baskets
    FROM held x JOIN held y USING (store_id, basket_id)
    WHERE x.item <> y.item
    GROUP BY ALL
)
SELECT p.store_id, antecedent, consequent, baskets, baskets / a.n AS confidence,
       (baskets / a.n) / (c.n / total) AS lift
FROM pairs p
JOIN stores s ON s.store_id = p.store_id
JOIN items a ON a.store_id = p.store_id AND a.item = antecedent
JOIN items c ON c.store_id = p.store_id AND c.item = consequent
WHERE baskets >= 3 AND 100 * baskets >= total AND 2 * baskets >= a.n
