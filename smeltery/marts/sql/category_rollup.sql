-- uses: sales_star
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END
        AS level,
    category, subcategory, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue, count(DISTINCT product_key) AS products,
    revenue / (SELECT nullif(sum(sales_amount), 0) FROM sales_star) AS revenue_share
FROM sales_star
GROUP BY ROLLUP (category, subcategory)
HAVING count(*) > 0
