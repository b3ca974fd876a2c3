WITH ${providers},
best_rows AS (
    FROM providers
    WHERE rndrng_npi IS NOT NULL AND payment IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY data_year, rndrng_prvdr_state_abrvtn, rndrng_npi
        ORDER BY payment DESC, rndrng_prvdr_last_org_name NULLS LAST
    )
)
SELECT
    data_year,
    rndrng_prvdr_state_abrvtn,
    (row_number() OVER (
        PARTITION BY data_year, rndrng_prvdr_state_abrvtn ORDER BY payment DESC, rndrng_npi
    ))::INTEGER AS position,
    rndrng_npi,
    rndrng_prvdr_last_org_name,
    payment AS tot_mdcr_pymt_amt
FROM best_rows
QUALIFY position <= 10
