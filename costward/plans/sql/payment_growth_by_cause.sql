WITH ${providers},
years AS (
    SELECT
        rndrng_prvdr_type,
        data_year,
        sum(cents) AS all_cents,
        sum(if(active, 0, cents)) AS other_cents,
        sum(cents) FILTER (active) / 100 AS paid,
        nullif(count(*) FILTER (active), 0) AS providers,
        sum(tot_benes) FILTER (active) / providers AS caseload,
        sum(services) FILTER (active) / sum(tot_benes) FILTER (active) AS intensity,
        paid / sum(services) FILTER (active) AS price
    FROM (SELECT *, payment > 0 AND tot_benes > 0 AND services > 0 AND services < 2147483648 AS active FROM providers)
    GROUP BY rndrng_prvdr_type, data_year
)
SELECT * EXCLUDE (explained, weight) FROM (
    SELECT
        latest.rndrng_prvdr_type,
        latest.data_year,
        (latest.all_cents - earlier.all_cents) / 100 AS payment_change,
        round(latest.paid - earlier.paid, 2) AS explained,
        if(explained = 0, latest.paid, explained / ln(latest.paid / earlier.paid)) AS weight,
        coalesce(weight * ln(latest.providers / earlier.providers), 0) AS from_providers,
        coalesce(weight * ln(latest.caseload / earlier.caseload), 0) AS from_caseload,
        coalesce(weight * ln(latest.intensity / earlier.intensity), 0) AS from_intensity,
        coalesce(weight * ln(latest.price / earlier.price), 0) AS from_price,
        if(weight IS NULL, payment_change, (latest.other_cents - earlier.other_cents) / 100) AS from_other
    FROM years latest
    JOIN years earlier
        ON earlier.rndrng_prvdr_type IS NOT DISTINCT FROM latest.rndrng_prvdr_type
        AND earlier.data_year = latest.data_year - 1
)
