entry_lists AS (
    SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$.Records[*]') AS entries
    FROM arrival_events
),
record_fields AS (
    SELECT
        event_id,
        sent_at,
        received_at,
        record_index::INTEGER AS record_index,
        entries[record_index + 1] AS entry,
        if(json_type(entry, '$.s3.bucket.name') = 'VARCHAR', entry ->> '$.s3.bucket.name', NULL) AS bucket_name,
        if(json_type(entry, '$.s3.object.key') = 'VARCHAR', entry ->> '$.s3.object.key', NULL) AS object_key,
        json_extract_string(entry, '$.s3.object.eTag') AS etag,
        CASE WHEN json_type(entry, '$.s3.object.size') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(entry, '$.s3.object.size') AS BIGINT)
        END AS size_bytes
    FROM (SELECT *, unnest(range(greatest(len(entries), 1))) AS record_index FROM entry_lists)
),
records AS (SELECT *, ${verdict_reason} AS reason FROM record_fields)
