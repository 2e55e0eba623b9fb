-- Raw product versions with the end date rebuilt from the next version's start.
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       CAST(CAST(lead(prd_start_dt) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                    prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST)
           AS DATE) - 1 AS DATE) AS prd_end_dt
FROM crm_prd_info
