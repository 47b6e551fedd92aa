-- uses: fact_sales
SELECT fact_sales.*, customer_id, gender, birthdate, country, marital_status,
    product_number, product_name, category, subcategory, product_line, cost
FROM fact_sales
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
