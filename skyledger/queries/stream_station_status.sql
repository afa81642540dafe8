WITH seen AS (
    SELECT network_id, station_id, max(observed_at) AS last_observed_at
    FROM measurement_updates
    WHERE parameter IN ('temperature', 'rainfall', 'humidity', 'wind-speed', 'wind-direction')
        AND observed_at IS NOT NULL AND station_id IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT network_id, station_id, name, last_observed_at,
    CASE WHEN last_observed_at IS NULL THEN 'never_seen' WHEN name IS NULL THEN 'unregistered'
        WHEN last_observed_at + INTERVAL 3 HOUR < max(last_observed_at) OVER (PARTITION BY network_id) THEN 'silent'
        ELSE 'live' END AS status
FROM stations FULL JOIN seen USING (network_id, station_id)
