WITH delta AS (SELECT * FROM {{crm_sales_delta as crm_sales_details, silver_sales}})
SELECT * EXCLUDE (dwh_create_date), 'base' AS origin
FROM {{silver_sales}} AS base
ANTI JOIN delta ON upper(rtrim(base.sls_ord_num, ' ')) = upper(rtrim(delta.sls_ord_num, ' '))
UNION ALL
SELECT * EXCLUDE (dwh_create_date), 'delta' FROM delta WHERE sls_ord_num IS NOT NULL
