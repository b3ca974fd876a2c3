rndrng_npi,
rndrng_prvdr_last_org_name,
rndrng_prvdr_type,
rndrng_prvdr_state_abrvtn,
payment AS tot_mdcr_pymt_amt,
charged AS tot_sbmtd_chrg,
allowed AS tot_mdcr_alowd_amt,
tot_benes,
try_cast(trunc(services) AS INTEGER) AS tot_srvcs,
coalesce(diabetes, 0) AS bene_cc_ph_diabetes_v2_pct,
coalesce(hypertension, 0) AS bene_cc_ph_hypertension_v2_pct,
coalesce(hf_nonihd, 0) AS bene_cc_ph_hf_nonihd_v2_pct,
coalesce(ckd, 0) AS bene_cc_ph_ckd_v2_pct,
is_high_cost_outlier
