SELECT *,
    lead(prd_start_dt) OVER (
        PARTITION BY upper(rtrim(prd_key, ' '))
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
            prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
    ) AS next_start
FROM crm_prd_info
