WITH replaced AS (SELECT cst_id FROM {{merge_customers}} WHERE action <> 'kept')
SELECT * FROM crm_cust_info ANTI JOIN replaced USING (cst_id)
UNION ALL
SELECT * FROM crm_cust_delta SEMI JOIN replaced USING (cst_id)
