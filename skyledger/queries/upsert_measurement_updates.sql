WITH accepted AS (
    SELECT DISTINCT * FROM measurement_updates
    WHERE observed_at IS NOT NULL AND station_id IS NOT NULL AND value IS NOT NULL AND units IS NOT NULL
), net AS (
    SELECT network_id, observed_at, station_id, parameter, count(*) AS applied,
        last(value ORDER BY received_at, update_id) AS value, first(units ORDER BY received_at, update_id) AS units
    FROM accepted
    GROUP BY ALL
)
SELECT network_id, observed_at, station_id, parameter, coalesce(net.value, m.value) AS value,
    coalesce(m.units, net.units) AS units, measurement_id IS NOT NULL AS was_stored,
    coalesce(applied, 0) AS updates_applied
FROM measurements m FULL JOIN net USING (network_id, observed_at, station_id, parameter)
