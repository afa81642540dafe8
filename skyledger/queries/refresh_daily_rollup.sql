WITH accepted AS (
    SELECT DISTINCT * FROM measurement_updates
    WHERE observed_at IS NOT NULL AND station_id IS NOT NULL AND value IS NOT NULL AND units IS NOT NULL
), corrected AS (
    SELECT network_id, observed_at, station_id, parameter, last(value ORDER BY received_at, update_id) AS value
    FROM accepted
    GROUP BY ALL
), merged AS (
    SELECT network_id, observed_at, parameter, coalesce(c.value, m.value) AS value, c.value IS NOT NULL AS updated
    FROM measurements m FULL JOIN corrected c USING (network_id, observed_at, station_id, parameter)
), checked AS (
    SELECT *, value BETWEEN CASE parameter WHEN 'temperature' THEN -10 ELSE 0 END
        AND CASE parameter WHEN 'temperature' THEN 50 WHEN 'rainfall' THEN 200 WHEN 'humidity' THEN 100
            WHEN 'wind-speed' THEN 150 WHEN 'wind-direction' THEN 360 ELSE 1000 END AS in_range
    FROM merged
)
SELECT network_id, parameter, observed_at::DATE AS observed_on, count(*) FILTER (in_range) AS readings,
    min(value) FILTER (in_range) AS min_value, max(value) FILTER (in_range) AS max_value,
    avg(value) FILTER (in_range) AS mean_value, bool_or(updated) AS refreshed
FROM checked
WHERE parameter <> 'wind-direction'
GROUP BY ALL
HAVING readings > 0
