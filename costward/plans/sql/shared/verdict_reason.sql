CASE
    WHEN bucket_name IS NULL OR object_key IS NULL OR size_bytes IS NULL THEN 'malformed_event'
    WHEN NOT ends_with(object_key, '.csv') THEN 'invalid_type'
    WHEN size_bytes = 0 THEN 'empty'
    ELSE 'ok'
END
