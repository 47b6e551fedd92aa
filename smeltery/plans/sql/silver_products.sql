-- uses: product_successions
SELECT prd_id,
    translate(prd_key[1:5], '-', '_') AS cat_id,
    prd_key[7:] AS prd_key,
    prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))],
        'n/a'
    ) AS prd_line,
    prd_start_dt::DATE AS prd_start_dt,
    next_start::DATE - 1 AS prd_end_dt,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM product_successions
