WITH ${providers}
SELECT
    rndrng_npi,
    data_year,
    rndrng_prvdr_type,
    payment AS tot_mdcr_pymt_amt,
    rank() OVER (PARTITION BY data_year ORDER BY payment DESC) AS national_rank,
    cume_dist() OVER (PARTITION BY data_year ORDER BY payment) AS national_percentile,
    cume_dist() OVER (PARTITION BY data_year, rndrng_prvdr_type ORDER BY payment)
        AS specialty_percentile
FROM providers
WHERE payment IS NOT NULL
UNION ALL
SELECT rndrng_npi, data_year, rndrng_prvdr_type, NULL, NULL, NULL, NULL
FROM providers
WHERE payment IS NULL
