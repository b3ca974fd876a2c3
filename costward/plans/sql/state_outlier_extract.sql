WITH ${providers}, processed AS (SELECT ${processed_columns} FROM providers)
SELECT
    rndrng_npi,
    rndrng_prvdr_last_org_name,
    rndrng_prvdr_type,
    rndrng_prvdr_state_abrvtn,
    tot_mdcr_pymt_amt,
    tot_benes,
    tot_srvcs
FROM processed
WHERE rndrng_prvdr_state_abrvtn = 'CA' AND is_high_cost_outlier
