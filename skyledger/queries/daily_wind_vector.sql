WITH pairs AS (
    SELECT network_id, station_id, observed_at, s.value AS speed, d.value AS direction
    FROM measurements s JOIN measurements d USING (network_id, station_id, observed_at)
    WHERE s.parameter = 'wind-speed' AND s.value BETWEEN 0 AND 150
        AND d.parameter = 'wind-direction' AND d.value BETWEEN 0 AND 360
), vectors AS (
    SELECT network_id, station_id, observed_at::DATE AS observed_on, count(*) AS pairs, avg(speed) AS mean_speed,
        avg(speed * sin(radians(direction))) AS east, avg(speed * cos(radians(direction))) AS north,
        sqrt(east * east + north * north) AS length, (degrees(atan2(east, north)) + 360) % 360 AS bearing
    FROM pairs
    GROUP BY network_id, station_id, observed_on
)
SELECT network_id, station_id, observed_on, pairs, mean_speed, if(length < 1e-6, 0, length) AS resultant_speed,
    CASE WHEN length < 1e-6 THEN NULL WHEN least(bearing, 360 - bearing) <= 1e-6 THEN 0
        ELSE bearing END AS resultant_direction,
    resultant_speed / nullif(mean_speed, 0) AS steadiness
FROM vectors
