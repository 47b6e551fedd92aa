-- uses: held_customers as crm_cust_info, held_products as crm_prd_info, held_sales as crm_sales_details
-- uses: held_demographics as erp_cust_az12, held_locations as erp_loc_a101
-- uses: held_categories as erp_px_cat_g1v2, sales_star
SELECT order_number, order_date, sales_amount, quantity, price, customer_key, customer_id, gender, birthdate,
    country, product_key, product_number, category, cost
FROM sales_star
