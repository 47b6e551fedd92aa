SELECT place AS raw,
    translate(cid, '-', '') AS cid,
    coalesce(
        MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(trim(cntry, ' '))],
        nullif(trim(cntry, ' '), ''),
        'n/a'
    ) AS cntry
FROM erp_loc_a101 AS place
