WITH checked AS (
    SELECT *, value BETWEEN CASE parameter WHEN 'temperature' THEN -10 ELSE 0 END
        AND CASE parameter WHEN 'temperature' THEN 50 WHEN 'rainfall' THEN 200 WHEN 'humidity' THEN 100
            WHEN 'wind-speed' THEN 150 WHEN 'wind-direction' THEN 360 ELSE 1000 END AS in_range
    FROM measurements
)
SELECT network_id, station_id, parameter, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings,
    min(value) AS min_value, max(value) AS max_value, sum(value) AS sum_value, avg(value) AS mean_value
FROM checked
WHERE in_range AND parameter <> 'wind-direction'
GROUP BY ALL
