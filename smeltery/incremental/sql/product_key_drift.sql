SELECT product_number, old_key, new_key,
    CASE WHEN old_key IS NULL THEN 'new' WHEN old_key = new_key THEN 'same' ELSE 'moved' END AS status
FROM (
    SELECT upper(rtrim(product_number, ' ')) AS product_number, min(product_key) AS new_key
    FROM {{all_product_versions as crm_prd_info, dim_products}}
    GROUP BY 1
)
LEFT JOIN (
    SELECT upper(rtrim(product_number, ' ')) AS product_number, min(product_key) AS old_key
    FROM {{dim_products}}
    GROUP BY 1
) USING (product_number)
WHERE product_number IS NOT NULL
