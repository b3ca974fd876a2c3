WITH ${providers},
expectations AS (
    SELECT *, avg(cents) OVER (PARTITION BY data_year, rndrng_prvdr_type) / 100 AS expected
    FROM providers
    WHERE payment IS NOT NULL
)
SELECT
    rndrng_prvdr_state_abrvtn,
    count(*) AS provider_count,
    sum(cents) / 100 AS total_payment,
    sum(expected) AS expected_payment,
    total_payment / nullif(expected_payment, 0) AS cost_index
FROM expectations
GROUP BY rndrng_prvdr_state_abrvtn
