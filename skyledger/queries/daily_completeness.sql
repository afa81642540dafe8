WITH checked AS (
    SELECT *, value BETWEEN CASE parameter WHEN 'temperature' THEN -10 ELSE 0 END
        AND CASE parameter WHEN 'temperature' THEN 50 WHEN 'rainfall' THEN 200 WHEN 'humidity' THEN 100
            WHEN 'wind-speed' THEN 150 WHEN 'wind-direction' THEN 360 ELSE 1000 END AS in_range
    FROM measurements
), calendar AS (
    SELECT network_id,
        unnest(generate_series(min(observed_at)::DATE, max(observed_at)::DATE, INTERVAL 1 DAY))::DATE AS observed_on
    FROM measurements
    GROUP BY network_id
), sensors AS (SELECT DISTINCT network_id, station_id, parameter FROM measurements)
SELECT network_id, station_id, parameter, observed_on, count(observed_at) AS readings,
    count(*) FILTER (in_range) AS usable_readings,
    count(DISTINCT hour(observed_at)) FILTER (in_range) AS hours_covered, hours_covered / 24 AS coverage
FROM sensors JOIN calendar USING (network_id)
LEFT JOIN (SELECT *, observed_at::DATE AS observed_on FROM checked)
    USING (network_id, station_id, parameter, observed_on)
GROUP BY network_id, station_id, parameter, observed_on
