WITH ${providers},
cutoffs AS (
    SELECT data_year, quantile_cont(coalesce(payment, 0), 0.99) AS p99_payment
    FROM providers
    GROUP BY ALL
)
SELECT
    data_year,
    count(*) AS provider_count,
    p99_payment,
    count(*) FILTER (coalesce(payment, 0) > p99_payment) AS above_p99,
    count(*) FILTER (is_high_cost_outlier) AS above_fixed,
    count(*) FILTER (NOT is_high_cost_outlier) / count(*) AS fixed_quantile
FROM providers JOIN cutoffs USING (data_year)
GROUP BY ALL
