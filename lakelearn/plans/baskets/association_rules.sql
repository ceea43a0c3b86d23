-- Rules from a frequent set less one product to that product.
WITH RECURSIVE
held AS (SELECT DISTINCT basket_id AS basket, product_id AS item FROM basket_lines WHERE product_id IS NOT NULL),
common AS (
    SELECT *, (SELECT count(DISTINCT basket) FROM held) AS total, count(*) OVER (PARTITION BY item) AS baskets FROM held
),
occurrences AS (
    SELECT basket, [item] AS itemset, total, baskets FROM common WHERE baskets >= 5 AND 500 * baskets >= total
    UNION ALL
    SELECT * FROM (
        SELECT o.basket, list_append(itemset, item), o.total, count(*) OVER (PARTITION BY itemset, item) AS n
        FROM occurrences o JOIN common c ON c.basket = o.basket AND c.item > o.itemset[-1]
    )
    WHERE n >= 5 AND 500 * n >= total
),
frequent AS (SELECT DISTINCT itemset, total, baskets FROM occurrences),
rules AS (
    SELECT list_filter(itemset, lambda item: item <> consequent) AS antecedent, consequent, baskets, total
    FROM (SELECT *, unnest(itemset) AS consequent FROM frequent)
)
SELECT antecedent, consequent, r.baskets, r.baskets / r.total AS support, r.baskets / a.baskets AS confidence,
       (r.baskets / a.baskets) / (c.baskets / r.total) AS lift
FROM rules r JOIN frequent a ON a.itemset = antecedent JOIN frequent c ON c.itemset = [consequent]
WHERE 5 * r.baskets >= 3 * a.baskets
