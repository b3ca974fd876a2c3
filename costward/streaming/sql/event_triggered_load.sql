WITH ${event_records}, ${landed_records}
SELECT
    file_id,
    object_key,
    if(loadable, 'SUCCEEDED', 'FAILED') AS status,
    coalesce(record_count, 0) AS rows_written,
    coalesce(outlier_count, 0) AS outliers
FROM files
LEFT JOIN file_totals USING (file_id)
SEMI JOIN (FROM records WHERE record_index = 0) USING (bucket_name, object_key, size_bytes)
