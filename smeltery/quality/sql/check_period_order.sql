-- uses: layered_products
SELECT layer, prd_id, prd_key, prd_nm, prd_start_dt, prd_end_dt
FROM layered_products
WHERE prd_end_dt < prd_start_dt
