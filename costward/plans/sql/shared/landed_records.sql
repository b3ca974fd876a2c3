${landed_files},
raw AS (
    SELECT
        file_id,
        line_no,
        integers[list_position(names, 'rndrng_npi')] AS rndrng_npi,
        nullif(fields[list_position(names, 'rndrng_prvdr_last_org_name')], '')
            AS rndrng_prvdr_last_org_name,
        nullif(fields[list_position(names, 'rndrng_prvdr_type')], '') AS rndrng_prvdr_type,
        nullif(fields[list_position(names, 'rndrng_prvdr_state_abrvtn')], '')
            AS rndrng_prvdr_state_abrvtn,
        decimals[list_position(names, 'tot_mdcr_pymt_amt')] AS tot_mdcr_pymt_amt,
        decimals[list_position(names, 'tot_sbmtd_chrg')] AS tot_sbmtd_chrg,
        decimals[list_position(names, 'tot_mdcr_alowd_amt')] AS tot_mdcr_alowd_amt,
        integers[list_position(names, 'tot_benes')] AS tot_benes,
        decimals[list_position(names, 'tot_srvcs')] AS tot_srvcs,
        decimals[list_position(names, 'bene_cc_ph_diabetes_v2_pct')] AS bene_cc_ph_diabetes_v2_pct,
        decimals[list_position(names, 'bene_cc_ph_hypertension_v2_pct')]
            AS bene_cc_ph_hypertension_v2_pct,
        decimals[list_position(names, 'bene_cc_ph_hf_nonihd_v2_pct')] AS bene_cc_ph_hf_nonihd_v2_pct,
        decimals[list_position(names, 'bene_cc_ph_ckd_v2_pct')] AS bene_cc_ph_ckd_v2_pct
    FROM body
    WHERE loadable AND len(fields) = len(names)
),
loaded AS (SELECT file_id, ${usable_values} FROM raw),
file_totals AS (
    SELECT
        file_id,
        count(*) AS record_count,
        count(*) FILTER (is_high_cost_outlier) AS outlier_count,
        sum(cents) / 100 AS total_payment
    FROM loaded
    GROUP BY ALL
)
