WITH pairs AS (
    SELECT network_id, station_id, observed_at, s.value AS speed, d.value AS direction
    FROM measurements s JOIN measurements d USING (network_id, station_id, observed_at)
    WHERE s.parameter = 'wind-speed' AND s.value BETWEEN 0 AND 150
        AND d.parameter = 'wind-direction' AND d.value BETWEEN 0 AND 360
)
SELECT network_id, station_id,
    CASE WHEN speed < 1 THEN -1 ELSE floor((direction + 11.25) / 22.5)::INT % 16 END AS sector, count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY network_id, station_id) AS share,
    avg(speed) AS mean_speed, max(speed) AS max_speed
FROM pairs
GROUP BY network_id, station_id, sector
