WITH ${providers},
checks AS (
    SELECT data_year, unnest(map_entries(MAP {
        'missing_id': rndrng_npi IS NULL,
        'bad_state': NOT regexp_full_match(coalesce(rndrng_prvdr_state_abrvtn, ''), '[A-Z]{2}'),
        'missing_specialty': coalesce(rndrng_prvdr_type, '') = '',
        'missing_payment': payment IS NULL,
        'negative_payment': payment < 0,
        'payment_above_allowed': payment > allowed,
        'allowed_above_charged': allowed > charged,
        'bad_services': services < 0 OR services >= 2147483648,
        'bad_percentage': diabetes NOT BETWEEN 0 AND 100 OR hypertension NOT BETWEEN 0 AND 100
            OR hf_nonihd NOT BETWEEN 0 AND 100 OR ckd NOT BETWEEN 0 AND 100
    })) AS outcome
    FROM providers
)
SELECT
    data_year,
    outcome.key AS rule_name,
    count(*) AS rows_checked,
    count(*) FILTER (outcome.value) AS rows_failed
FROM checks
GROUP BY ALL
