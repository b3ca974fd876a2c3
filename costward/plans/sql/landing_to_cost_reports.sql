WITH ${landed_records},
summaries AS (
    SELECT report, group_value, count(*) AS provider_count, ${payment_measures}
    FROM (
        SELECT
            unnest(['specialties', 'states']) AS report,
            unnest([rndrng_prvdr_type, rndrng_prvdr_state_abrvtn]) AS group_value,
            cents
        FROM loaded
    )
    GROUP BY ALL
)
SELECT
    report,
    (row_number() OVER (
        PARTITION BY report
        ORDER BY if(report = 'states', total_payment, avg_payment) DESC NULLS LAST, group_value
    ))::INTEGER AS position,
    * EXCLUDE (report)
FROM summaries
QUALIFY position <= 10
