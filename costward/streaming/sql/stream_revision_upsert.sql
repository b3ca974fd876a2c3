WITH ${latest_revisions}
SELECT
    rndrng_npi,
    data_year,
    revision_id,
    revised_at,
    rndrng_prvdr_type,
    rndrng_prvdr_state_abrvtn,
    payment AS tot_mdcr_pymt_amt,
    is_high_cost_outlier
FROM latest
