-- uses: all_customer_records
WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number
    FROM all_customer_records
    WHERE cst_id IS NOT NULL
), reachable(cst_id, other) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT reachable.cst_id, next.cst_id
    FROM reachable
    JOIN numbers AS here ON here.cst_id = reachable.other
    JOIN numbers AS next ON next.number = here.number
)
SELECT cst_id, min(other) AS master_id, count(DISTINCT other) AS cluster_size FROM reachable GROUP BY ALL
