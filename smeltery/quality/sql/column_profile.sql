WITH all_rows AS (
    SELECT 'crm_cust_info' AS table_name, * FROM crm_cust_info
    UNION ALL BY NAME SELECT 'crm_prd_info' AS table_name, * FROM crm_prd_info
    UNION ALL BY NAME SELECT 'crm_sales_details' AS table_name, * FROM crm_sales_details
    UNION ALL BY NAME SELECT 'erp_cust_az12' AS table_name, * FROM erp_cust_az12
    UNION ALL BY NAME SELECT 'erp_loc_a101' AS table_name, * FROM erp_loc_a101
    UNION ALL BY NAME SELECT 'erp_px_cat_g1v2' AS table_name, * FROM erp_px_cat_g1v2
), declared(table_name, column_name) AS (
    SELECT 'crm_cust_info', column_name FROM (DESCRIBE main.crm_cust_info)
    UNION ALL SELECT 'crm_prd_info', column_name FROM (DESCRIBE main.crm_prd_info)
    UNION ALL SELECT 'crm_sales_details', column_name FROM (DESCRIBE main.crm_sales_details)
    UNION ALL SELECT 'erp_cust_az12', column_name FROM (DESCRIBE main.erp_cust_az12)
    UNION ALL SELECT 'erp_loc_a101', column_name FROM (DESCRIBE main.erp_loc_a101)
    UNION ALL SELECT 'erp_px_cat_g1v2', column_name FROM (DESCRIBE main.erp_px_cat_g1v2)
), profiles AS (
    SELECT table_name, count(*) AS size,
        struct_pack(
            filled := count(COLUMNS(* EXCLUDE (table_name))),
            different := count(DISTINCT COLUMNS(* EXCLUDE (table_name))),
            lowest := min(COLUMNS(* EXCLUDE (table_name)))::VARCHAR,
            highest := max(COLUMNS(* EXCLUDE (table_name)))::VARCHAR,
            longest := max(length(COLUMNS(* EXCLUDE (table_name))::VARCHAR)),
            kind := typeof(min(COLUMNS(* EXCLUDE (table_name))))
        )
    FROM all_rows
    GROUP BY table_name
)
SELECT table_name, column_name, coalesce(size, 0) AS row_count, coalesce(size - facts.filled, 0) AS null_count,
    coalesce(facts.different, 0) AS distinct_count,
    if(facts.kind = 'TIMESTAMP', facts.lowest[:19], facts.lowest) AS min_value,
    if(facts.kind = 'TIMESTAMP', facts.highest[:19], facts.highest) AS max_value,
    if(facts.kind = 'VARCHAR', facts.longest, NULL)::INT AS max_length
FROM declared
LEFT JOIN (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name, size)) INTO NAME column_name VALUE facts)
    USING (table_name, column_name)
