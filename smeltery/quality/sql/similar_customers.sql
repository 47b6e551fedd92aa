-- uses: matched_customers
-- The built-in edit distance counts bytes, so one edit is tested for directly, on characters.
WITH people AS (
    SELECT DISTINCT cst_id, bdate,
        translate(
            cst_firstname || chr(1) || chr(1) || cst_lastname,
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM matched_customers
)
SELECT DISTINCT a.cst_id AS customer_a, b.cst_id AS customer_b, (a.name <> b.name)::INT AS distance
FROM people AS a
JOIN people AS b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
WHERE list_bool_or([
    a.name[:kept] = b.name[:kept] AND (
        a.name[kept + 2:] IN (b.name[kept + 1:], b.name[kept + 2:]) OR a.name[kept + 1:] = b.name[kept + 2:]
    )
    FOR kept IN range(length(a.name) + 1)
])
