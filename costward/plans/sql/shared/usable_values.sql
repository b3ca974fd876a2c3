rndrng_npi,
rndrng_prvdr_last_org_name,
rndrng_prvdr_type,
nullif(rndrng_prvdr_state_abrvtn, '') AS rndrng_prvdr_state_abrvtn,
if(isfinite(tot_mdcr_pymt_amt), tot_mdcr_pymt_amt, NULL) AS payment,
if(isfinite(tot_sbmtd_chrg), tot_sbmtd_chrg, NULL) AS charged,
if(isfinite(tot_mdcr_alowd_amt), tot_mdcr_alowd_amt, NULL) AS allowed,
tot_benes,
if(isfinite(tot_srvcs), tot_srvcs, NULL) AS services,
if(isfinite(bene_cc_ph_diabetes_v2_pct), bene_cc_ph_diabetes_v2_pct, NULL) AS diabetes,
if(isfinite(bene_cc_ph_hypertension_v2_pct), bene_cc_ph_hypertension_v2_pct, NULL) AS hypertension,
if(isfinite(bene_cc_ph_hf_nonihd_v2_pct), bene_cc_ph_hf_nonihd_v2_pct, NULL) AS hf_nonihd,
if(isfinite(bene_cc_ph_ckd_v2_pct), bene_cc_ph_ckd_v2_pct, NULL) AS ckd,
round(payment * 100)::HUGEINT AS cents,
coalesce(payment > 1033737, false) AS is_high_cost_outlier
