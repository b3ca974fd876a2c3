WITH ${providers}
SELECT
    rndrng_prvdr_type,
    count(*) AS provider_count,
    sum(tot_benes)::BIGINT AS total_benes,
    sum(services) AS total_services,
    total_services / total_benes AS services_per_bene,
    sum(payment) / total_benes AS payment_per_bene,
    sum(payment) / total_services AS payment_per_service
FROM providers
WHERE payment IS NOT NULL AND tot_benes > 0 AND services > 0
GROUP BY rndrng_prvdr_type
