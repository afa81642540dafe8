WITH checked AS (
    SELECT *, value BETWEEN CASE parameter WHEN 'temperature' THEN -10 ELSE 0 END
        AND CASE parameter WHEN 'temperature' THEN 50 WHEN 'rainfall' THEN 200 WHEN 'humidity' THEN 100
            WHEN 'wind-speed' THEN 150 WHEN 'wind-direction' THEN 360 ELSE 1000 END AS in_range
    FROM measurements
)
SELECT network_id, station_id, parameter, observed_at::DATE::TIMESTAMP AS period_start, 'day' AS grain,
    count(*) AS source_rows, count(*) FILTER (in_range) AS usable_rows,
    CASE WHEN parameter = 'rainfall' THEN sum(value) FILTER (in_range)
        WHEN parameter <> 'wind-direction' THEN avg(value) FILTER (in_range) END AS value
FROM checked
WHERE observed_at < TIMESTAMP '2024-02-15'
GROUP BY network_id, station_id, parameter, period_start
UNION ALL
SELECT network_id, station_id, parameter, observed_at, 'reading', 1, in_range::BIGINT, value
FROM checked
WHERE observed_at >= TIMESTAMP '2024-02-15'
