-- uses: matched_products
SELECT prd_id, prd_key, cat_id, cat, subcat, maintenance FROM matched_products
