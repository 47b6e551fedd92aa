SELECT person AS raw,
    regexp_replace(cid, '^NAS', '', 'i') AS cid,
    if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
    coalesce(
        MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))], 'n/a'
    ) AS gen
FROM erp_cust_az12 AS person
