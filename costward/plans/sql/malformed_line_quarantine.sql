WITH ${landed_files},
checked AS (
    SELECT
        *,
        list_filter([
            'bene_cc_ph_ckd_v2_pct', 'bene_cc_ph_diabetes_v2_pct', 'bene_cc_ph_hf_nonihd_v2_pct',
            'bene_cc_ph_hypertension_v2_pct', 'rndrng_npi', 'tot_benes', 'tot_mdcr_alowd_amt',
            'tot_mdcr_pymt_amt', 'tot_sbmtd_chrg', 'tot_srvcs'
        ], lambda name: fields[list_position(names, name)] <> '' AND if(
            name IN ('rndrng_npi', 'tot_benes'),
            integers[list_position(names, name)] IS NULL,
            decimals[list_position(names, name)] IS NULL
        )) AS unreadable,
        CASE
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN len(unreadable) > 0 THEN 'bad_number'
        END AS reason
    FROM body
    WHERE loadable
)
SELECT
    file_id,
    line_no,
    reason,
    if(reason = 'bad_number', unreadable[1], NULL) AS column_name,
    line_text
FROM checked
WHERE reason IS NOT NULL
