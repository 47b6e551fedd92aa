SELECT *
FROM (VALUES
    (1, 'crm_cust_info', ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
    (2, 'crm_prd_info', ['bigint', 'text', 'text', 'int', 'text', 'timestamp', 'timestamp']),
    (3, 'crm_sales_details', ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
    (4, 'erp_cust_az12', ['text', 'date', 'text']),
    (5, 'erp_loc_a101', ['text', 'text']),
    (6, 'erp_px_cat_g1v2', ['text', 'text', 'text', 'text'])
) AS layouts(step, source_name, kinds)
