-- uses: fact_sales
SELECT category, product_line, country, marital_status, count(*) AS line_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue, count(DISTINCT customer_id) AS buyers,
    count(DISTINCT product_id) AS product_versions
FROM fact_sales
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
GROUP BY ALL
