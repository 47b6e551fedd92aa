-- uses: fact_sales
SELECT customer_key, customer_id, country, count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count,
    count(DISTINCT product_key) AS products, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue, min(order_date) AS first_order,
    max(order_date) AS last_order, revenue / nullif(order_count, 0) AS average_order
FROM dim_customers
LEFT JOIN fact_sales USING (customer_key)
GROUP BY 1, 2, 3
