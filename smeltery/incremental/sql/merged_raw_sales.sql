SELECT *
FROM crm_sales_details AS base
ANTI JOIN crm_sales_delta AS delta ON upper(rtrim(base.sls_ord_num, ' ')) = upper(rtrim(delta.sls_ord_num, ' '))
UNION ALL
SELECT * FROM crm_sales_delta WHERE sls_ord_num IS NOT NULL
