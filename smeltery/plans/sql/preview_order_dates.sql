-- uses: repaired_sales
SELECT sls_ord_num, raw.sls_order_dt, sls_order_dt AS cleaned FROM repaired_sales
