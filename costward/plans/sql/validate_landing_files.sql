SELECT
    file_id,
    bucket_name,
    object_key,
    size_bytes,
    if(reason = 'ok', 200, 400) AS status_code,
    reason,
    ${verdict_message} AS message
FROM (SELECT *, ${verdict_reason} AS reason FROM landing_files)
