-- uses: sales_star
SELECT order_year, category,
    (row_number() OVER (PARTITION BY order_year, category ORDER BY revenue DESC, product_key))::INT AS place,
    product_key, product_number, product_name, revenue, units
FROM (
    SELECT year(order_date)::INT AS order_year, category, product_key, product_number, product_name,
        coalesce(sum(sales_amount), 0)::BIGINT AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM sales_star
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
