WITH ${event_records}
SELECT
    to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
    reason,
    count(*) AS event_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS late_count,
    (sum(size_bytes) FILTER (reason <> 'malformed_event'))::BIGINT AS total_bytes
FROM records
WHERE record_index = 0
GROUP BY ALL
