SELECT prd_id, prd_start_dt, prd_start_dt::DATE AS cleaned FROM crm_prd_info
