WITH readings AS (
    SELECT network_id, station_id, observed_at, max(value) AS value
    FROM measurement_updates
    WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50 AND observed_at IS NOT NULL AND station_id IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT *, min(observed_at) FILTER (value < 31)
        OVER (PARTITION BY network_id, station_id ORDER BY observed_at DESC) AS cleared_at
    FROM readings
), raised AS (
    SELECT *, min(observed_at) FILTER (value >= 33) OVER (PARTITION BY network_id, station_id, cleared_at) AS raised_at
    FROM stretches
    WHERE value >= 31
)
SELECT network_id, station_id, raised_at, cleared_at, count(*) AS readings, max(value) AS peak_temperature
FROM raised
WHERE observed_at >= raised_at
GROUP BY ALL
