SELECT *
FROM (
    SELECT unnest(['bronze', 'silver']) AS layer, *
    FROM (
        SELECT table_name, unnest(names) AS column_name
        FROM (VALUES
            ('crm_cust_info', ['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr']),
            ('crm_prd_info', ['prd_key', 'prd_nm']),
            ('crm_sales_details', ['sls_ord_num', 'sls_prd_key']),
            ('erp_px_cat_g1v2', ['cat', 'subcat', 'maintenance'])
        ) AS checked(table_name, names)
    )
)
WHERE layer = 'bronze' OR table_name <> 'erp_px_cat_g1v2'
