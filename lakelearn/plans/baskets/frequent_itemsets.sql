-- All sets of products in at least 5 and 0.2% of the baskets, grown one product at a time.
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
frequent AS (SELECT DISTINCT itemset, total, baskets FROM occurrences)
SELECT itemset, len(itemset)::INTEGER AS set_size, baskets, baskets / total AS support,
       NOT EXISTS (
           SELECT 1 FROM frequent larger
           WHERE len(larger.itemset) > len(f.itemset) AND list_has_all(larger.itemset, f.itemset)
       ) AS maximal
FROM frequent f
