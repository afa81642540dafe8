WITH updates AS (SELECT DISTINCT * FROM measurement_updates), matched AS (
    SELECT t.update_id AS temperature_update_id, h.update_id AS humidity_update_id, network_id, station_id, observed_at,
        t.value AS temperature, h.value AS humidity
    FROM updates t JOIN updates h USING (network_id, station_id, observed_at)
    WHERE t.parameter = 'temperature' AND t.value BETWEEN -10 AND 50
        AND h.parameter = 'humidity' AND h.value > 0 AND h.value <= 100
        AND h.received_at BETWEEN t.received_at - INTERVAL 1 HOUR AND t.received_at + INTERVAL 1 HOUR
)
SELECT * EXCLUDE (g), 243.12 * g / (17.62 - g) AS dew_point
FROM (SELECT *, ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) AS g FROM matched)
