CASE reason
    WHEN 'invalid_type' THEN 'Invalid file type: ' || object_key
    WHEN 'empty' THEN 'Empty file: ' || object_key
    WHEN 'ok' THEN 'Validation passed.'
END
