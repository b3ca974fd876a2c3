WITH ${providers},
totals AS (
    SELECT
        rndrng_prvdr_state_abrvtn,
        count(*) AS total_provider,
        ${payment_measures},
        count(*) FILTER (is_high_cost_outlier) AS outlier_count
    FROM providers
    GROUP BY ALL
)
SELECT
    rndrng_prvdr_state_abrvtn,
    (row_number() OVER (
        ORDER BY total_payment DESC NULLS LAST, rndrng_prvdr_state_abrvtn NULLS LAST
    ))::INTEGER AS position,
    * EXCLUDE (rndrng_prvdr_state_abrvtn)
FROM totals
