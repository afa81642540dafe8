WITH checked AS (
    SELECT *, value BETWEEN CASE parameter WHEN 'temperature' THEN -10 ELSE 0 END
        AND CASE parameter WHEN 'temperature' THEN 50 WHEN 'rainfall' THEN 200 WHEN 'humidity' THEN 100
            WHEN 'wind-speed' THEN 150 WHEN 'wind-direction' THEN 360 ELSE 1000 END AS in_range
    FROM measurements
), marked AS (
    SELECT *, value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY network_id, station_id, parameter ORDER BY observed_at) AS starts
    FROM checked
    WHERE in_range AND parameter IN ('temperature', 'humidity', 'wind-speed', 'wind-direction')
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY network_id, station_id, parameter ORDER BY observed_at) AS run
    FROM marked
)
SELECT network_id, station_id, parameter, min(observed_at) AS run_start, max(observed_at) AS run_end,
    count(*) AS readings, min(value) AS value
FROM numbered
GROUP BY network_id, station_id, parameter, run
HAVING readings >= 8 AND run_end >= run_start + INTERVAL 3 HOUR
