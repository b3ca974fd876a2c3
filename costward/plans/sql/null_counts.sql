UNPIVOT (
    SELECT
        count(*) FILTER (rndrng_npi IS NULL) AS rndrng_npi,
        count(*) FILTER (tot_benes IS NULL) AS tot_benes,
        count(*) - count(nullif(COLUMNS('_(org_name|type|abrvtn)$'), '')),
        count(*) - count(nullif(
            isfinite(COLUMNS('_(amt|chrg|srvcs)$|_(diabetes|hypertension|hf_nonihd|ckd)_')), false
        ))
    FROM provider_raw
) ON COLUMNS(*) INTO NAME column_name VALUE n_null
