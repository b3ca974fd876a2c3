SELECT
    (sent_at AT TIME ZONE 'UTC')::DATE AS sent_on,
    count(*) AS event_count,
    quantile_cont(delay, 0.5) AS median_seconds,
    quantile_cont(delay, 0.95) AS p95_seconds,
    quantile_cont(delay, 0.99) AS p99_seconds,
    max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM arrival_events)
GROUP BY ALL
