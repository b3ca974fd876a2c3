WITH ${providers}
SELECT
    data_year,
    rndrng_prvdr_state_abrvtn,
    rndrng_prvdr_type,
    count(*) AS provider_count,
    ${payment_measures},
    count(*) FILTER (is_high_cost_outlier) AS outlier_count
FROM providers
GROUP BY ALL
