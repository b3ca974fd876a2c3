WITH ${providers},
payments AS (
    SELECT
        rndrng_npi,
        max(payment) FILTER (data_year = latest_year - 1) AS previous_payment,
        max(payment) FILTER (data_year = latest_year) AS latest_payment
    FROM (SELECT *, max(data_year) OVER () AS latest_year FROM providers)
    WHERE rndrng_npi IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN previous_payment IS NULL THEN 'new'
        WHEN latest_payment IS NULL THEN 'gone'
        WHEN latest_payment > previous_payment THEN 'up'
        WHEN latest_payment < previous_payment THEN 'down'
        ELSE 'same'
    END AS status,
    if(previous_payment > 0, latest_payment / previous_payment, NULL) AS payment_ratio,
    coalesce(latest_payment, 0) > 1033737 AND coalesce(previous_payment, 0) <= 1033737
        AS became_outlier
FROM payments
WHERE previous_payment IS NOT NULL OR latest_payment IS NOT NULL
