WITH ${providers}
SELECT rndrng_prvdr_type, count(*) AS provider_count, ${payment_measures}
FROM providers
GROUP BY ALL
ORDER BY avg_payment DESC NULLS LAST, rndrng_prvdr_type NULLS LAST
LIMIT 10
