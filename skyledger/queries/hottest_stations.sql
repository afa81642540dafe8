WITH highs AS (
    SELECT network_id, station_id, observed_at::DATE AS observed_on, max(value) AS temperature_max,
        first(observed_at ORDER BY value DESC, observed_at) AS reached_at
    FROM measurements
    WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50
    GROUP BY ALL
)
SELECT network_id, observed_on, (row_number() OVER ranking)::INT AS place, station_id, name, temperature_max, reached_at
FROM highs LEFT JOIN stations USING (network_id, station_id)
WINDOW ranking AS (PARTITION BY network_id, observed_on ORDER BY temperature_max DESC, reached_at, station_id)
QUALIFY place <= 3
