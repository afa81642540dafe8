WITH hot_days AS (
    SELECT network_id, station_id, observed_at::DATE AS day, max(value) AS high, min(value) AS low
    FROM measurements
    WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50
    GROUP BY ALL
    HAVING high >= 33
), numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY network_id, station_id ORDER BY day))::INT AS spell FROM hot_days
)
SELECT network_id, station_id, min(day) AS first_date, max(day) AS last_date, count(*) AS spell_days,
    max(high) AS peak_temperature, max(low) AS warmest_minimum
FROM numbered
GROUP BY network_id, station_id, spell
HAVING spell_days >= 3
