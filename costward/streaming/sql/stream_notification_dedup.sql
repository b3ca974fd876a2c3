WITH ${event_records}
SELECT bucket_name, object_key, etag, min(sent_at) AS first_sent_at, count(*) AS mentions
FROM records
WHERE reason = 'ok'
GROUP BY ALL
