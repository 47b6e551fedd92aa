SELECT * EXCLUDE (dwh_create_date, is_delta),
    CASE WHEN NOT is_delta THEN 'kept' WHEN count(*) OVER same_id = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM (
    SELECT *, false AS is_delta FROM {{silver_customers}}
    UNION ALL
    SELECT *, true FROM {{crm_cust_delta as crm_cust_info, silver_customers}}
)
WINDOW same_id AS (PARTITION BY cst_id)
QUALIFY row_number() OVER (same_id ORDER BY cst_create_date DESC NULLS LAST, is_delta DESC) = 1
