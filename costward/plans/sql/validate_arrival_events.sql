WITH ${event_records}
SELECT
    event_id,
    bucket_name,
    object_key,
    size_bytes,
    if(reason = 'ok', 200, 400) AS status_code,
    reason,
    ${verdict_message} AS message,
    to_json(message)::VARCHAR AS body
FROM records
WHERE record_index = 0
