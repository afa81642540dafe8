WITH hourly AS (
    SELECT network_id, station_id, date_trunc('hour', observed_at) AS hour_start, avg(value) AS mean
    FROM measurements
    WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50
    GROUP BY ALL
),
sites AS (SELECT * FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
centres AS (SELECT * FROM areas WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
distances AS (
    SELECT network_id, a.name AS area, station_id,
        2 * 6371 * asin(least(1, sqrt(pow(sin(radians(s.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(s.latitude))
            * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) AS km
    FROM centres a JOIN sites s USING (network_id)
)
SELECT network_id, area, hour_start, count(*) AS stations_used, min(km) AS nearest_km,
    sum(mean / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)) AS temperature
FROM distances JOIN hourly USING (network_id, station_id)
WHERE km <= 10
GROUP BY ALL
