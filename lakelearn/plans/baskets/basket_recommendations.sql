-- Each basket's three most confident further products.
WITH held AS (SELECT DISTINCT basket_id AS basket, product_id AS item FROM basket_lines WHERE product_id IS NOT NULL),
items AS (SELECT item, count(*) AS n, (SELECT count(DISTINCT basket) FROM held) AS total FROM held GROUP BY item),
pairs AS (
    SELECT x.item AS antecedent, y.item AS consequent, count(*) AS baskets
    FROM held x JOIN held y ON x.basket = y.basket AND x.item <> y.item
    GROUP BY ALL
),
rules AS (
    SELECT antecedent, consequent, baskets / a.n AS confidence
    FROM pairs JOIN items a ON a.item = antecedent JOIN items c ON c.item = consequent
    WHERE baskets >= 5 AND 1000 * baskets >= a.total AND 10 * baskets >= a.n AND baskets * a.total > a.n * c.n
),
candidates AS (
    SELECT h.basket, product_id, product_name, antecedent, confidence
    FROM held h
    JOIN rules ON antecedent = h.item
    JOIN products ON product_id = consequent
    ANTI JOIN held owned ON owned.basket = h.basket AND owned.item = consequent
    QUALIFY row_number() OVER (PARTITION BY h.basket, product_id ORDER BY confidence DESC, antecedent) = 1
)
SELECT basket AS basket_id,
       (row_number() OVER (PARTITION BY basket ORDER BY confidence DESC, product_id))::INTEGER AS rank,
       product_id, product_name, antecedent AS because_of, confidence
FROM candidates
QUALIFY rank <= 3
