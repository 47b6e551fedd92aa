-- uses: preview_identified_customers
SELECT DISTINCT ON (cst_id) *
FROM preview_identified_customers
ORDER BY cst_id, cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
    cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
