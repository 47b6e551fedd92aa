SELECT * FROM crm_prd_info UNION ALL SELECT * FROM crm_prd_delta
