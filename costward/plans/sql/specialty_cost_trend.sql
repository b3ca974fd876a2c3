WITH ${providers},
years AS (
    SELECT
        rndrng_prvdr_type,
        data_year,
        count(*) AS provider_count,
        median(payment) AS median_payment,
        ${payment_measures}
    FROM providers
    GROUP BY ALL
)
SELECT
    years.rndrng_prvdr_type,
    years.data_year,
    years.provider_count,
    years.avg_payment,
    years.median_payment,
    years.total_payment,
    years.total_payment / nullif(earlier.total_payment, 0) AS total_ratio
FROM years
LEFT JOIN years earlier
    ON earlier.rndrng_prvdr_type IS NOT DISTINCT FROM years.rndrng_prvdr_type
    AND earlier.data_year = years.data_year - 1
