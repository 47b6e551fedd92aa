-- uses: sales_star
SELECT product_key, dim_products.product_number, dim_products.product_name, dim_products.category,
    count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count, count(DISTINCT customer_id) AS buyers,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
    min(order_date) AS first_sale, max(order_date) AS last_sale, revenue / nullif(units, 0) AS average_price
FROM dim_products
LEFT JOIN sales_star USING (product_key)
GROUP BY 1, 2, 3, 4
