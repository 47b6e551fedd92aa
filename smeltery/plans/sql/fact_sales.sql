-- uses: silver_sales, dim_products, dim_customers
SELECT *
FROM (
    SELECT sls_ord_num, product_key, customer_key, COLUMNS('^sls_.*_dt$'), sls_sales, sls_quantity, sls_price
    FROM silver_sales
    LEFT JOIN dim_products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
    LEFT JOIN dim_customers ON sls_cust_id = customer_id
) AS named(
    order_number, product_key, customer_key, order_date, shippin_date, due_date, sales_amount, quantity, price
)
