WITH ${providers}
SELECT
    rndrng_prvdr_type,
    count(*) AS provider_count,
    round(sum(charged), 2) AS total_charged,
    round(sum(allowed), 2) AS total_allowed,
    sum(cents) / 100 AS total_payment,
    sum(charged) / sum(allowed) AS markup,
    sum(payment) / sum(allowed) AS paid_share,
    median(charged / allowed) AS median_markup
FROM providers
WHERE charged IS NOT NULL AND payment IS NOT NULL AND allowed > 0
GROUP BY ALL
