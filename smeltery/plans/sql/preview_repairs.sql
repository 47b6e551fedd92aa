-- uses: repaired_sales
SELECT raw.sls_sales AS old_sales, raw.sls_price AS old_price, raw.sls_quantity AS old_quantities,
    sls_sales, sls_price, sls_quantity
FROM repaired_sales
