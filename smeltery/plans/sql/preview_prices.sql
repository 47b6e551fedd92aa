-- uses: repaired_sales
SELECT raw.sls_sales, raw.sls_quantity, raw.sls_price, sls_price AS cleaned FROM repaired_sales
