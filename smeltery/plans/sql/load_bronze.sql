-- uses: held_customers as crm_cust_info, held_products as crm_prd_info, held_sales as crm_sales_details
-- uses: held_demographics as erp_cust_az12, held_locations as erp_loc_a101
-- uses: held_categories as erp_px_cat_g1v2, column_profile
SELECT table_name, column_name, delivery_date AS held_delivery, row_count, null_count, distinct_count
FROM column_profile
LEFT JOIN held_deliveries ON source_name = table_name
