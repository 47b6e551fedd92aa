-- uses: layered_products
SELECT layer, prd_id, prd_key, prd_cost FROM layered_products WHERE (prd_cost >= 0) IS NOT TRUE
