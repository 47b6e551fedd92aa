SELECT prd_id, prd_cost, coalesce(prd_cost, 0) AS cleaned FROM crm_prd_info
