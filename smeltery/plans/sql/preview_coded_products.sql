SELECT * FROM crm_prd_info WHERE upper(trim(prd_line, ' ')) IN ('M', 'R', 'S', 'T')
