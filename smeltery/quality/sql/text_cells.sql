-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations
SELECT layer, table_name, column_name, json_extract_string(cells, column_name) AS value
FROM (
    SELECT *, unnest(json_keys(cells)) AS column_name
    FROM (
        SELECT 'bronze', 'crm_cust_info', to_json(t) FROM crm_cust_info AS t
        UNION ALL SELECT 'bronze', 'crm_prd_info', to_json(t) FROM crm_prd_info AS t
        UNION ALL SELECT 'bronze', 'crm_sales_details', to_json(struct_pack(sls_ord_num, sls_prd_key))
            FROM crm_sales_details
        UNION ALL SELECT 'bronze', 'erp_cust_az12', to_json(t) FROM erp_cust_az12 AS t
        UNION ALL SELECT 'bronze', 'erp_loc_a101', to_json(t) FROM erp_loc_a101 AS t
        UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', to_json(t) FROM erp_px_cat_g1v2 AS t
        UNION ALL SELECT 'silver', 'crm_cust_info', to_json(t) FROM silver_customers AS t
        UNION ALL SELECT 'silver', 'crm_prd_info', to_json(t) FROM silver_products AS t
        UNION ALL SELECT 'silver', 'crm_sales_details', to_json(struct_pack(sls_ord_num, sls_prd_key))
            FROM silver_sales
        UNION ALL SELECT 'silver', 'erp_cust_az12', to_json(t) FROM silver_demographics AS t
        UNION ALL SELECT 'silver', 'erp_loc_a101', to_json(t) FROM silver_locations AS t
    ) AS records(layer, table_name, cells)
)
