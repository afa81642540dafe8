WITH accepted AS (
    SELECT DISTINCT * FROM measurement_updates
    WHERE observed_at IS NOT NULL AND station_id IS NOT NULL AND value IS NOT NULL AND units IS NOT NULL
)
SELECT network_id, observed_at, station_id, parameter, last(value ORDER BY received_at, update_id) AS value,
    first(units ORDER BY received_at, update_id) AS units, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at, last(update_id ORDER BY received_at, update_id) AS last_update_id
FROM accepted
GROUP BY ALL
