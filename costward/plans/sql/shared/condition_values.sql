condition_values AS (
    SELECT
        *,
        unnest(['diabetes', 'hypertension', 'hf_nonihd', 'ckd']) AS condition_name,
        unnest([diabetes, hypertension, hf_nonihd, ckd]) AS percentage
    FROM providers
    WHERE tot_benes > 0
)
