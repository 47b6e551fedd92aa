-- uses: product_successions
SELECT * EXCLUDE (prd_cost, prd_line, next_start), next_start - INTERVAL 1 DAY AS prd_end_dt_test
FROM product_successions
