WITH checked AS (
    SELECT *, value BETWEEN CASE parameter WHEN 'temperature' THEN -10 ELSE 0 END
        AND CASE parameter WHEN 'temperature' THEN 50 WHEN 'rainfall' THEN 200 WHEN 'humidity' THEN 100
            WHEN 'wind-speed' THEN 150 WHEN 'wind-direction' THEN 360 ELSE 1000 END AS in_range
    FROM measurements
)
SELECT network_id, station_id, parameter, observed_at, value, units, lag(value) OVER sensor AS previous_value,
    date_diff('microsecond', observed_at, max(observed_at) OVER (PARTITION BY network_id)) / 1e6 AS age_seconds
FROM checked
WHERE in_range
WINDOW sensor AS (PARTITION BY network_id, station_id, parameter ORDER BY observed_at)
QUALIFY lead(observed_at) OVER sensor IS NULL
