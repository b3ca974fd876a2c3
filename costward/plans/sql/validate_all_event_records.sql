WITH ${event_records}
SELECT
    event_id,
    record_index,
    bucket_name,
    object_key,
    size_bytes,
    if(reason = 'ok', 200, 400) AS status_code,
    reason
FROM records
