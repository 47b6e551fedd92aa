-- uses: repaired_sales
SELECT order_month, count(*) AS line_count, count(*) FILTER (spaces) AS bad_spaces,
    count(*) FILTER (dates) AS bad_dates, count(*) FILTER (out_of_order) AS bad_sequence,
    count(*) FILTER (measures) AS bad_measures,
    count(*) FILTER (spaces OR dates OR out_of_order OR measures) AS bad_lines
FROM (
    SELECT order_month,
        regexp_matches(sls_ord_num, '^ | $') OR regexp_matches(sls_prd_key, '^ | $') AS spaces,
        list_bool_or([
            number NOT BETWEEN 19900101 AND 20500101 OR try_strptime(number::VARCHAR, '%Y%m%d') IS NULL
            FOR number IN [sls_order_dt, sls_ship_dt, sls_due_dt]
            IF number IS NOT NULL
        ]) AS dates,
        sls_order_dt > least(sls_ship_dt, sls_due_dt) AS out_of_order,
        (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::BIGINT * sls_price)
            IS NOT TRUE AS measures
    FROM (SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, raw.* FROM repaired_sales)
)
GROUP BY ALL
