WITH ${providers},
years AS (
    SELECT rndrng_npi, data_year, max(cents) AS cents, bool_or(is_high_cost_outlier) AS flagged
    FROM providers
    WHERE rndrng_npi IS NOT NULL AND payment IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, data_year - row_number() OVER (PARTITION BY rndrng_npi, flagged ORDER BY data_year) AS run
    FROM years
)
SELECT
    rndrng_npi,
    count(*)::INTEGER AS years_paid,
    (count(*) FILTER (flagged))::INTEGER AS outlier_years,
    min(data_year) FILTER (flagged) AS first_outlier_year,
    max(data_year) FILTER (flagged) AS last_outlier_year,
    (max(run_length) FILTER (flagged))::INTEGER AS longest_run,
    sum(cents) FILTER (flagged) / 100 AS outlier_payment
FROM (SELECT *, count(*) OVER (PARTITION BY rndrng_npi, flagged, run) AS run_length FROM runs)
GROUP BY ALL
HAVING outlier_years >= 2
