WITH ${providers},
flags AS (
    SELECT
        *,
        is_high_cost_outlier AS by_load,
        coalesce(payment, 0) > (SELECT quantile_cont(coalesce(payment, 0), 0.99) FROM providers)
            AS by_analyst
    FROM providers
)
SELECT
    rndrng_prvdr_type,
    count(*) AS provider_count,
    avg(payment) AS load_mean,
    avg(coalesce(payment, 0)) AS exploratory_mean,
    count(*) FILTER (by_load AND by_analyst) AS flagged_both,
    count(*) FILTER (by_load AND NOT by_analyst) AS flagged_load_only,
    count(*) FILTER (by_analyst AND NOT by_load) AS flagged_exploratory_only
FROM flags
GROUP BY ALL
