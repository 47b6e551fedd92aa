-- uses: silver_sales, silver_products
WITH known AS (
    SELECT upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_key IS NOT NULL
), unknown AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS unknown_number, count(*) AS line_count,
        coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM silver_sales
    WHERE unknown_number IS NOT NULL AND unknown_number NOT IN (FROM known)
    GROUP BY ALL
)
SELECT unknown_number, line_count, revenue,
    CASE WHEN trimmed IN (FROM known) THEN trimmed WHEN shortened IN (FROM known) THEN shortened END AS suggested_number
FROM (
    SELECT *, trim(unknown_number, ' ') AS trimmed, regexp_replace(trimmed, '-[^-]*$', '') AS shortened FROM unknown
)
