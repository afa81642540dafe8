WITH hourly AS (
    SELECT network_id, station_id, date_trunc('hour', observed_at) AS hour_start, avg(value) AS mean
    FROM measurements
    WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50
    GROUP BY ALL
),
sites AS (SELECT * FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
distances AS (
    SELECT network_id, a.station_id AS station_a, b.station_id AS station_b,
        2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM sites a JOIN sites b USING (network_id)
), pairs AS (
    SELECT network_id, a.station_id AS station_a, b.station_id AS station_b, count(*) AS shared_hours,
        CASE WHEN max(a.mean) - min(a.mean) >= 1e-6 AND max(b.mean) - min(b.mean) >= 1e-6
            THEN corr(a.mean, b.mean) END AS correlation,
        avg(abs(a.mean - b.mean)) AS mean_abs_difference
    FROM hourly a JOIN hourly b USING (network_id, hour_start)
    WHERE a.station_id < b.station_id
    GROUP BY network_id, station_a, station_b
)
SELECT * FROM pairs LEFT JOIN distances USING (network_id, station_a, station_b) WHERE shared_hours >= 48
