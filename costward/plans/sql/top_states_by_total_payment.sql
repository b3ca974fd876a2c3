WITH ${providers}
SELECT rndrng_prvdr_state_abrvtn, count(*) AS total_provider, ${payment_measures}
FROM providers
GROUP BY ALL
ORDER BY total_payment DESC NULLS LAST, rndrng_prvdr_state_abrvtn NULLS LAST
LIMIT 10
