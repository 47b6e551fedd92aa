-- uses: silver_products
SELECT category_id, if(listed IS NULL, 'not_in_lookup', 'unused') AS problem, coalesce(used, listed) AS row_count
FROM (
    SELECT upper(rtrim(cat_id, ' ')) AS category_id, count(*) AS used
    FROM silver_products
    WHERE prd_end_dt IS NULL
    GROUP BY ALL
)
FULL JOIN (
    SELECT upper(rtrim(id, ' ')) AS category_id, count(*) AS listed FROM erp_px_cat_g1v2 GROUP BY ALL
) USING (category_id)
WHERE category_id IS NOT NULL AND (used IS NULL OR listed IS NULL)
