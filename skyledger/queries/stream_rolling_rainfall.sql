WITH readings AS (
    SELECT network_id, station_id, observed_at, last(value ORDER BY received_at, update_id) AS value
    FROM measurement_updates
    WHERE parameter = 'rainfall' AND observed_at IS NOT NULL AND station_id IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
), windowed AS (
    SELECT *, date_trunc('hour', observed_at) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM readings
    WHERE value BETWEEN 0 AND 200
)
SELECT network_id, station_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS readings,
    sum(value) AS total_mm, max(value) AS peak_mm
FROM windowed
GROUP BY ALL
