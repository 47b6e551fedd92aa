SELECT cst_id AS customer_id, row_number() OVER (ORDER BY min(load_no), cst_id) AS customer_key,
    min(load_no) AS first_load
FROM (SELECT cst_id, 1 AS load_no FROM crm_cust_info UNION ALL SELECT cst_id, 2 FROM crm_cust_delta)
WHERE cst_id IS NOT NULL
GROUP BY cst_id
