-- uses: fact_sales
SELECT *, product_key IS NULL AS missing_product, customer_key IS NULL AS missing_customer
FROM fact_sales
WHERE missing_product OR missing_customer
