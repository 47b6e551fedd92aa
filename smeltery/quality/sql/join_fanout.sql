-- uses: dim_customers, dim_products
SELECT *, count(*) AS duplicates
FROM (
    SELECT 'dim_customers' AS dimension, customer_id::VARCHAR AS business_key FROM dim_customers
    UNION ALL SELECT 'dim_products', upper(rtrim(product_number, ' ')) FROM dim_products
)
GROUP BY ALL
HAVING duplicates > 1
