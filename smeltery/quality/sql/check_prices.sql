-- uses: layered_measures
SELECT layer, sls_ord_num, sls_prd_key, sls_price FROM layered_measures WHERE (sls_price >= 0) IS NOT TRUE
