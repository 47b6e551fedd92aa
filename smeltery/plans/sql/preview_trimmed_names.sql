SELECT cst_id, cst_firstname AS raw_cst_firstname, cst_lastname AS raw_cst_lastname,
    trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname
FROM crm_cust_info
