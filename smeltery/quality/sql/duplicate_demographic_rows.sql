-- uses: silver_demographics
SELECT cid, bdate, gen, row_number() OVER (same_id ORDER BY bdate DESC NULLS LAST, cid, gen) AS flag_last
FROM silver_demographics
WINDOW same_id AS (PARTITION BY upper(rtrim(cid, ' ')))
QUALIFY count(cid) OVER same_id <> 1
