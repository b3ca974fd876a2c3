WITH ${providers},
summaries AS (
    SELECT
        rndrng_prvdr_state_abrvtn, rndrng_prvdr_type, count(*) AS provider_count, ${payment_measures}
    FROM providers
    GROUP BY ALL
)
SELECT
    rndrng_prvdr_state_abrvtn,
    (row_number() OVER (
        PARTITION BY rndrng_prvdr_state_abrvtn
        ORDER BY avg_payment DESC NULLS LAST, rndrng_prvdr_type NULLS LAST
    ))::INTEGER AS position,
    * EXCLUDE (rndrng_prvdr_state_abrvtn)
FROM summaries
QUALIFY position <= 10
