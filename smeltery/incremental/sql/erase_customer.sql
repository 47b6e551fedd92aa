-- uses: sales_star, sales_quarantine, ingest_rejects, silver_demographics, silver_locations
WITH numbers AS (
    SELECT DISTINCT request_id, upper(rtrim(cst_key, ' ')) AS number
    FROM (
        SELECT request_id, cst_key FROM erasure_requests
        UNION ALL
        SELECT request_id, record.cst_key FROM erasure_requests JOIN crm_cust_info AS record USING (cst_id)
    )
    WHERE number <> '' AND number NOT IN (
        SELECT upper(rtrim(cst_key, ' '))
        FROM silver_customers ANTI JOIN erasure_requests USING (cst_id)
        WHERE cst_key IS NOT NULL
    )
), rejected AS (
    SELECT string_split_regex(line_text, '[,;]') AS fields, source_name,
        CASE source_name WHEN 'crm_cust_info' THEN fields[1] WHEN 'crm_sales_details' THEN fields[3] END AS id
    FROM ingest_rejects
), stored(layer, table_name, id, number) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id, cst_key FROM crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id, cst_key FROM silver_customers
    UNION ALL SELECT unnest(['bronze', 'silver']), 'crm_sales_details', sls_cust_id, NULL FROM crm_sales_details
    UNION ALL SELECT unnest(['bronze', 'silver']), 'erp_cust_az12', NULL, cid FROM silver_demographics
    UNION ALL SELECT unnest(['bronze', 'silver']), 'erp_loc_a101', NULL, cid FROM silver_locations
    UNION ALL SELECT 'gold', 'dim_customers', customer_id, NULL FROM dim_customers
    UNION ALL SELECT 'quarantine', 'sales_quarantine', sls_cust_id, NULL FROM sales_quarantine
    UNION ALL
    SELECT 'gold', 'fact_sales', sls_cust_id, NULL
    FROM silver_sales
    LEFT JOIN dim_products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
    LEFT JOIN dim_customers ON sls_cust_id = customer_id
    UNION ALL
    SELECT 'quarantine', 'ingest_rejects', if(id SIMILAR TO '[+-]?[0-9]+', try_cast(id AS BIGINT), NULL),
        CASE source_name
            WHEN 'crm_cust_info' THEN fields[2]
            WHEN 'erp_cust_az12' THEN regexp_replace(fields[1], '^NAS', '', 'i')
            WHEN 'erp_loc_a101' THEN replace(fields[1], '-', '')
        END
    FROM rejected
), sized AS (
    SELECT *, count(*) FILTER (is_erased IS NOT TRUE) OVER (PARTITION BY layer, table_name) AS rows_left
    FROM (
        SELECT *,
            id IN (SELECT cst_id FROM erasure_requests)
                OR id IS NULL AND upper(rtrim(number, ' ')) IN (SELECT number FROM numbers) AS is_erased
        FROM stored
    )
), matches AS (
    SELECT request_id, layer, table_name, rows_left FROM sized JOIN erasure_requests ON id = cst_id
    UNION ALL
    SELECT request_id, layer, table_name, rows_left
    FROM sized JOIN numbers ON id IS NULL AND upper(rtrim(sized.number, ' ')) = numbers.number
)
SELECT request_id, layer, table_name, count(layer) AS rows_erased, rows_left
FROM erasure_requests
LEFT JOIN matches USING (request_id)
GROUP BY ALL
