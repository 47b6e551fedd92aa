-- uses: merged_raw_customers as crm_cust_info, all_product_versions as crm_prd_info
-- uses: merged_raw_sales as crm_sales_details, star_figures
SELECT * FROM star_figures
