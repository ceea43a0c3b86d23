-- Pair rules of the training baskets, and how often they hold in the others.
WITH held AS (SELECT DISTINCT basket_id AS basket, product_id AS item FROM basket_lines WHERE product_id IS NOT NULL),
train AS (SELECT * FROM held WHERE basket % 5 <> 0),
test AS (SELECT * FROM held WHERE basket % 5 = 0),
pairs AS (
    SELECT x.item AS antecedent, y.item AS consequent, count(*) AS baskets
    FROM train x JOIN train y ON x.basket = y.basket AND x.item <> y.item
    GROUP BY ALL
),
rules AS (
    SELECT antecedent, consequent, baskets / n AS train_confidence
    FROM pairs JOIN (SELECT item AS antecedent, count(*) AS n FROM train GROUP BY item) USING (antecedent)
    WHERE baskets >= 5 AND 1000 * baskets >= (SELECT count(DISTINCT basket) FROM train) AND 10 * baskets >= 3 * n
)
SELECT antecedent, consequent, train_confidence, count(a.basket) AS fired, count(c.basket) AS hits,
       count(c.basket) / nullif(count(a.basket), 0) AS test_confidence
FROM rules
LEFT JOIN test a ON a.item = antecedent
LEFT JOIN test c ON c.item = consequent AND c.basket = a.basket
GROUP BY ALL
