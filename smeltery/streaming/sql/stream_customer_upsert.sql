-- uses: all_customer_records as crm_cust_info, silver_customers
SELECT * EXCLUDE (dwh_create_date) FROM silver_customers
