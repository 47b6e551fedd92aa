SELECT prd_key AS raw_key, translate(prd_key[1:5], '-', '_') AS cat_id, prd_key[7:] AS prd_key
FROM crm_prd_info
