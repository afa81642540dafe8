WITH checked AS (
    SELECT *, value BETWEEN CASE parameter WHEN 'temperature' THEN -10 ELSE 0 END
        AND CASE parameter WHEN 'temperature' THEN 50 WHEN 'rainfall' THEN 200 WHEN 'humidity' THEN 100
            WHEN 'wind-speed' THEN 150 WHEN 'wind-direction' THEN 360 ELSE 1000 END AS in_range
    FROM measurements
), counted AS (
    SELECT *, count(*) FILTER (NOT in_range)
        OVER (PARTITION BY network_id, station_id, parameter ORDER BY observed_at) AS faults
    FROM checked
)
SELECT network_id, station_id, parameter, lag(observed_at) OVER sensor AS gap_start, observed_at AS gap_end,
    date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds,
    faults - lag(faults) OVER sensor AS faulty_readings
FROM counted
WHERE in_range
WINDOW sensor AS (PARTITION BY network_id, station_id, parameter ORDER BY observed_at)
QUALIFY gap_seconds > 7200
