-- uses: join_fanout, silver_sales
SELECT dimension, business_key, duplicates, count(*) AS line_count, count(*) * (duplicates - 1) AS surplus_lines,
    (coalesce(sum(sls_sales), 0) * (duplicates - 1))::BIGINT AS surplus_revenue
FROM (
    SELECT 'dim_customers' AS dimension, sls_cust_id::VARCHAR AS business_key, sls_sales FROM silver_sales
    UNION ALL SELECT 'dim_products', upper(rtrim(sls_prd_key, ' ')), sls_sales FROM silver_sales
)
JOIN join_fanout USING (dimension, business_key)
GROUP BY dimension, business_key, duplicates
