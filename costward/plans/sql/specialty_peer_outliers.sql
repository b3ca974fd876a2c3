WITH ${providers}
SELECT
    rndrng_npi,
    data_year,
    rndrng_prvdr_type,
    payment AS tot_mdcr_pymt_amt,
    count(payment) OVER peers AS peer_count,
    quantile_cont(payment, 0.99) OVER peers AS peer_p99,
    is_high_cost_outlier
FROM providers
WINDOW peers AS (PARTITION BY data_year, rndrng_prvdr_type)
QUALIFY payment > round(peer_p99, 6)
