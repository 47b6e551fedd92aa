SELECT * FROM crm_cust_info UNION ALL SELECT * FROM crm_cust_delta
