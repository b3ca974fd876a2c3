WITH ${event_records},
arrivals AS (
    SELECT *, regexp_extract(object_key, '(?s)^(.*)/', 1) AS folder, epoch_us(sent_at) AS micros
    FROM records
    WHERE reason = 'ok'
),
pauses AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY bucket_name, folder ORDER BY micros) AS pause
    FROM arrivals
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (
        PARTITION BY bucket_name, folder ORDER BY micros
    ) AS burst
    FROM pauses
)
SELECT
    bucket_name,
    folder,
    min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at,
    count(*) AS record_count,
    count(DISTINCT object_key) AS file_count
FROM numbered
GROUP BY bucket_name, folder, burst
