WITH ${landed_records}
SELECT
    bucket_name,
    object_key,
    file_id,
    count(*) OVER (PARTITION BY bucket_name, object_key) - 1 AS superseded,
    coalesce(record_count, 0) AS rows_loaded,
    total_payment
FROM files LEFT JOIN file_totals USING (file_id)
WHERE loadable
QUALIFY 1 = row_number() OVER (
    PARTITION BY bucket_name, object_key ORDER BY uploaded_at DESC, file_id DESC
)
