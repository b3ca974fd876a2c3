WITH ${event_records}
SELECT
    file_id,
    object_key,
    count(record_index) AS mentions,
    count(*) FILTER (record_index = 0) AS first_mentions,
    CASE
        WHEN mentions = 0 THEN 'unannounced'
        WHEN first_mentions = 0 THEN 'overlooked'
        WHEN first_mentions = 1 THEN 'once'
        ELSE 'repeated'
    END AS status
FROM landing_files LEFT JOIN records USING (bucket_name, object_key, size_bytes)
GROUP BY file_id, object_key
