-- uses: layered_measures
SELECT layer, sls_sales, sls_quantity, sls_price
FROM layered_measures
WHERE (least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price)
    IS NOT TRUE
ORDER BY ALL NULLS FIRST
