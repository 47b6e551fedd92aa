-- uses: basket_entries
WITH twos AS (
    SELECT a.basket, a.item AS product_1, b.item AS product_2
    FROM basket_entries AS a
    JOIN basket_entries AS b ON a.basket = b.basket AND a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= 10
), threes AS (
    SELECT a.*, b.product_2 AS product_3
    FROM twos AS a
    JOIN twos AS b USING (basket, product_1)
    WHERE a.product_2 < b.product_2
    QUALIFY count(*) OVER (PARTITION BY product_1, a.product_2, b.product_2) >= 10
)
SELECT product_1, product_2, product_3, NULL::VARCHAR AS product_4, count(*) AS baskets FROM threes GROUP BY ALL
UNION ALL
SELECT product_1, product_2, a.product_3, b.product_3, count(*)
FROM threes AS a
JOIN threes AS b USING (basket, product_1, product_2)
WHERE a.product_3 < b.product_3
GROUP BY ALL
HAVING count(*) >= 10
