-- uses: text_cells
WITH keys AS (
    SELECT DISTINCT table_name, if(layer = 'bronze', 'raw', 'cleaned') AS form, upper(rtrim(value, ' ')) AS key
    FROM text_cells
    WHERE column_name IN ('cid', 'cst_key') AND value IS NOT NULL
), crm AS (
    SELECT key FROM keys WHERE table_name = 'crm_cust_info' AND form = 'raw'
)
SELECT erp_table, key_form, (SELECT count(*) FROM crm) - count(crm.key) AS crm_only,
    count(keys.key) - count(crm.key) AS erp_only, count(crm.key) AS in_both
FROM (
    SELECT erp_table, unnest(['raw', 'cleaned']) AS key_form
    FROM (VALUES ('erp_cust_az12'), ('erp_loc_a101')) AS erp(erp_table)
)
LEFT JOIN keys ON table_name = erp_table AND form = key_form
LEFT JOIN crm ON crm.key = keys.key
GROUP BY erp_table, key_form
