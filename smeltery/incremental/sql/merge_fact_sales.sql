SELECT * FROM {{merged_raw_sales as crm_sales_details, fact_sales}}
