WITH checked AS (
    SELECT *, value BETWEEN CASE parameter WHEN 'temperature' THEN -10 ELSE 0 END
        AND CASE parameter WHEN 'temperature' THEN 50 WHEN 'rainfall' THEN 200 WHEN 'humidity' THEN 100
            WHEN 'wind-speed' THEN 150 WHEN 'wind-direction' THEN 360 ELSE 1000 END AS in_range
    FROM measurements
)
SELECT network_id, station_id, observed_at::DATE AS observed_on, name,
    min(value) FILTER (parameter = 'temperature') AS temperature_min,
    max(value) FILTER (parameter = 'temperature') AS temperature_max,
    avg(value) FILTER (parameter = 'temperature') AS temperature_mean,
    first(observed_at ORDER BY value DESC, observed_at) FILTER (parameter = 'temperature') AS hottest_at,
    avg(value) FILTER (parameter = 'humidity') AS humidity_mean,
    sum(value) FILTER (parameter = 'rainfall') AS rainfall_total,
    max(value) FILTER (parameter = 'wind-speed') AS wind_speed_max
FROM checked LEFT JOIN stations USING (network_id, station_id)
WHERE in_range AND parameter IN ('temperature', 'humidity', 'rainfall', 'wind-speed')
GROUP BY ALL
