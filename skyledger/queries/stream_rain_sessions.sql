WITH marked AS (
    SELECT *, observed_at - INTERVAL 45 MINUTE
        > lag(observed_at) OVER (PARTITION BY network_id ORDER BY observed_at) AS starts
    FROM (SELECT DISTINCT * FROM measurement_updates)
    WHERE parameter = 'rainfall' AND value > 0 AND value <= 200 AND observed_at IS NOT NULL AND station_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY network_id ORDER BY observed_at) AS session FROM marked
)
SELECT network_id, min(observed_at) AS first_wet_at, max(observed_at) AS last_wet_at, count(*) AS reports,
    count(DISTINCT station_id) AS gauges, max(value) AS peak_mm
FROM numbered
GROUP BY network_id, session
