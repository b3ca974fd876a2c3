WITH ${providers}
SELECT
    grouping(data_year) = 0 AS by_year,
    grouping(rndrng_prvdr_state_abrvtn) = 0 AS by_state,
    grouping(rndrng_prvdr_type) = 0 AS by_specialty,
    data_year,
    rndrng_prvdr_state_abrvtn,
    rndrng_prvdr_type,
    count(*) AS provider_count,
    ${payment_measures},
    count(*) FILTER (is_high_cost_outlier) AS outlier_count
FROM providers
GROUP BY CUBE (data_year, rndrng_prvdr_state_abrvtn, rndrng_prvdr_type)
HAVING count(*) > 0
