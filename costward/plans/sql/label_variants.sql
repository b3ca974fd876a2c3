WITH ${providers},
spellings AS (
    SELECT scope, spelling, count(*) AS provider_count, sum(cents) / 100 AS total_payment
    FROM (
        SELECT
            unnest(['state', 'specialty']) AS scope,
            unnest([rndrng_prvdr_state_abrvtn, rndrng_prvdr_type]) AS spelling,
            cents
        FROM providers
    )
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (
    PARTITION BY scope, lower(trim(spelling, ' ')) ORDER BY provider_count DESC, spelling
) AS usual_spelling
FROM spellings
QUALIFY spelling <> usual_spelling
