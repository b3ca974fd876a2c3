WITH ${providers},
history AS (
    SELECT rndrng_prvdr_type AS specialty, quantile_cont(payment, 0.99) AS p99
    FROM providers
    GROUP BY ALL
)
SELECT DISTINCT
    revision_id,
    rndrng_npi,
    data_year,
    rndrng_prvdr_type,
    tot_mdcr_pymt_amt,
    coalesce(p99, 1033737) AS cutoff
FROM provider_revisions LEFT JOIN history ON specialty IS NOT DISTINCT FROM rndrng_prvdr_type
WHERE isfinite(tot_mdcr_pymt_amt) AND tot_mdcr_pymt_amt > round(cutoff, 6)
