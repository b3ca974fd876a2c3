WITH ${providers},
versions AS (
    SELECT rndrng_npi, data_year, count(*) AS version_count
    FROM (
        SELECT DISTINCT data_year, rndrng_prvdr_state_abrvtn AS state_as_written, ${usable_values}
        FROM provider_raw
    )
    GROUP BY ALL
)
SELECT
    rndrng_npi,
    data_year,
    count(*) AS row_count,
    version_count,
    min(payment) AS min_payment,
    max(payment) AS max_payment,
    (sum(cents) - max(cents)) / 100 AS excess_payment
FROM providers JOIN versions USING (rndrng_npi, data_year)
GROUP BY ALL
HAVING count(*) > 1
