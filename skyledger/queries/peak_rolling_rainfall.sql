WITH sums AS (
    SELECT network_id, station_id, window_hours, observed_at,
        sum(value) OVER (PARTITION BY network_id, station_id, window_hours ORDER BY epoch_us(observed_at)
            RANGE BETWEEN window_hours * 3600000000 - 1 PRECEDING AND CURRENT ROW) AS mm
    FROM (SELECT *, unnest([1, 6, 24]) AS window_hours FROM measurements)
    WHERE parameter = 'rainfall' AND value BETWEEN 0 AND 200
), compared AS (
    SELECT *, max(mm) OVER (PARTITION BY network_id, station_id, window_hours) AS peak_mm FROM sums
)
SELECT network_id, station_id, window_hours, peak_mm, min(observed_at) AS window_end
FROM compared
WHERE mm >= peak_mm - 1e-6
GROUP BY ALL
