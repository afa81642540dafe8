WITH marked AS (
    SELECT *, observed_at - INTERVAL 2 HOUR
        > lag(observed_at) OVER (PARTITION BY network_id, station_id ORDER BY observed_at) AS starts
    FROM measurements
    WHERE parameter = 'rainfall' AND value > 0 AND value <= 200
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY network_id, station_id ORDER BY observed_at) AS event
    FROM marked
)
SELECT network_id, station_id, min(observed_at) AS event_start, max(observed_at) AS event_end,
    count(*) AS wet_readings, sum(value) AS total_mm, max(value) AS peak_mm,
    first(observed_at ORDER BY value DESC, observed_at) AS peak_at
FROM numbered
GROUP BY network_id, station_id, event
