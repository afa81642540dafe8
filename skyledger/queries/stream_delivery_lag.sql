WITH deliveries AS (
    SELECT DISTINCT *, date_diff('microsecond', observed_at, received_at) / 1e6 AS delay FROM measurement_updates
)
SELECT network_id, parameter, date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
    count(*) FILTER (observed_at IS NULL OR station_id IS NULL OR value IS NULL OR units IS NULL) AS incomplete,
    count(*) FILTER (delay > 3600) AS late, count(*) FILTER (delay < 0) AS early, max(delay) AS max_lag_seconds
FROM deliveries
GROUP BY ALL
