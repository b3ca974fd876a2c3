WITH ${providers}
SELECT
    rndrng_prvdr_type,
    count(*) AS provider_count,
    count(*) FILTER (is_high_cost_outlier) AS outlier_count,
    coalesce(sum(cents) FILTER (is_high_cost_outlier), 0) / 100 AS outlier_payment,
    outlier_payment / nullif(sum(cents) / 100, 0) AS outlier_payment_share,
    avg(payment) FILTER (NOT is_high_cost_outlier) AS mean_without_outliers
FROM providers
GROUP BY rndrng_prvdr_type
