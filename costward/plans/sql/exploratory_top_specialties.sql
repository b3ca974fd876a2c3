WITH ${providers},
means AS (
    SELECT
        coalesce(nullif(rndrng_prvdr_type, ''), '0') AS specialty,
        sum(coalesce(cents, 0)) / (100 * count(*)) AS mean_payment
    FROM providers
    GROUP BY ALL
)
SELECT
    (row_number() OVER (ORDER BY mean_payment DESC, specialty))::INTEGER AS position,
    specialty AS rndrng_prvdr_type,
    mean_payment,
    '$' || format('{:,.2f}', mean_payment) AS mean_payment_text
FROM means
QUALIFY position <= 10
