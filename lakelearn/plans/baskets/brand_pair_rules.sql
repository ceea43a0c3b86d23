-- Rules from one brand to another among the orders.
WITH held AS (
    SELECT DISTINCT l_orderkey AS basket, p_brand AS item
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE p_brand IS NOT NULL
),
items AS (SELECT item, count(*) AS n, (SELECT count(DISTINCT basket) FROM held) AS total FROM held GROUP BY item),
pairs AS (
    SELECT x.item AS antecedent, y.item AS consequent, count(*) AS baskets
    FROM held x JOIN held y ON x.basket = y.basket AND x.item <> y.item
    GROUP BY ALL
)
SELECT antecedent, consequent, baskets, baskets / a.total AS support, baskets / a.n AS confidence,
       (baskets / a.n) / (c.n / c.total) AS lift
FROM pairs JOIN items a ON a.item = antecedent JOIN items c ON c.item = consequent
WHERE support >= 0.02 AND confidence >= 0.15
