WITH ${providers},
standing AS (
    SELECT rndrng_npi, data_year, rndrng_prvdr_state_abrvtn AS state, rndrng_prvdr_type AS specialty
    FROM providers
    WHERE rndrng_npi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rndrng_npi, data_year ORDER BY payment DESC, state, specialty) = 1
),
runs AS (
    SELECT *, data_year - row_number() OVER (PARTITION BY rndrng_npi, state, specialty ORDER BY data_year) AS run
    FROM standing
),
periods AS (
    SELECT rndrng_npi, state, specialty, run, min(data_year) AS first_year, max(data_year) AS last_year
    FROM runs
    GROUP BY ALL
)
SELECT
    rndrng_npi,
    (row_number() OVER career)::INTEGER AS version,
    state AS rndrng_prvdr_state_abrvtn,
    specialty AS rndrng_prvdr_type,
    first_year,
    last_year,
    CASE
        WHEN lag(last_year) OVER career IS NULL THEN 'new'
        WHEN lag(last_year) OVER career < first_year - 1 THEN 'returned'
        WHEN lag(specialty) OVER career IS NOT DISTINCT FROM specialty THEN 'state'
        WHEN lag(state) OVER career IS NOT DISTINCT FROM state THEN 'specialty'
        ELSE 'both'
    END AS change_reason,
    last_year = (SELECT max(data_year) FROM provider_raw) AS is_current
FROM periods
WINDOW career AS (PARTITION BY rndrng_npi ORDER BY first_year)
