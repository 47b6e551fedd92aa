-- uses: silver_products
SELECT prd_key, cat_id, prd_start_dt, prd_end_dt, prd_id, prd_cost
FROM silver_products
ORDER BY ALL NULLS FIRST
