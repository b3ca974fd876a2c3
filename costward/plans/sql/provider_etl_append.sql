SELECT
    rndrng_prvdr_state_abrvtn,
    count(*) FILTER (delivery = 1) AS rows_before,
    count(*) AS rows_after,
    count(*) FILTER (is_high_cost_outlier) AS outliers,
    sum(cents) / 100 AS total_payment
FROM (
    SELECT 1 AS delivery, ${usable_values} FROM provider_raw
    UNION ALL
    SELECT 2, ${usable_values} FROM provider_revisions
)
GROUP BY ALL
