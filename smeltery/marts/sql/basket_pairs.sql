-- uses: basket_entries
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_entries)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS together, a.baskets AS baskets_a,
    b.baskets AS baskets_b, together / baskets_a AS confidence,
    together * (SELECT count(DISTINCT basket) FROM basket_entries) / (baskets_a * baskets_b) AS lift
FROM counted AS a
JOIN counted AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING together >= 5
