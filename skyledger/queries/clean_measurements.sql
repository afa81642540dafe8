WITH checked AS (
    SELECT *, value BETWEEN CASE parameter WHEN 'temperature' THEN -10 ELSE 0 END
        AND CASE parameter WHEN 'temperature' THEN 50 WHEN 'rainfall' THEN 200 WHEN 'humidity' THEN 100
            WHEN 'wind-speed' THEN 150 WHEN 'wind-direction' THEN 360 ELSE 1000 END AS in_range
    FROM measurements
)
SELECT measurement_id, network_id, station_id, parameter, observed_at, value, 'out_of_range' AS reason
FROM checked
WHERE NOT in_range
UNION ALL
SELECT measurement_id, network_id, station_id, parameter, observed_at, value, 'spike'
FROM checked
WHERE in_range AND parameter = 'temperature'
WINDOW station AS (PARTITION BY network_id, station_id ORDER BY observed_at)
QUALIFY lag(observed_at) OVER station >= observed_at - INTERVAL 1 HOUR
    AND lead(observed_at) OVER station <= observed_at + INTERVAL 1 HOUR
    AND (value - lag(value) OVER station > 5.05 AND value - lead(value) OVER station > 5.05
        OR lag(value) OVER station - value > 5.05 AND lead(value) OVER station - value > 5.05)
