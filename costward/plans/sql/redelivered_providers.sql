WITH ${landed_records},
deliveries AS (
    SELECT *, rndrng_npi IS NOT NULL AND file_id <> first(file_id) OVER (
        PARTITION BY rndrng_npi ORDER BY uploaded_at, file_id
    ) AS again
    FROM loaded JOIN landing_files USING (file_id)
)
SELECT
    file_id,
    count(*) AS record_count,
    count(*) FILTER (again) AS redelivered_count,
    sum(cents) FILTER (again) / 100 AS redelivered_payment
FROM deliveries
GROUP BY ALL
