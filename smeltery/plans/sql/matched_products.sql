-- uses: silver_products
SELECT silver_products.*, cat, subcat, maintenance
FROM silver_products
LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(cat_id, ' ')) = upper(rtrim(id, ' '))
