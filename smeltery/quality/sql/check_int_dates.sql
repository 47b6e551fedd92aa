SELECT sls_ord_num, column_name, nullif(number, 0) AS value,
    if(number BETWEEN 19900101 AND 20500101, 'no_such_day', 'out_of_bounds') AS reason
FROM crm_sales_details UNPIVOT (number FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE number NOT BETWEEN 19900101 AND 20500101 OR try_strptime(number::VARCHAR, '%Y%m%d') IS NULL
