WITH hourly AS (
    SELECT network_id, station_id, date_trunc('hour', observed_at) AS hour_start, avg(value) AS mean
    FROM measurements
    WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50
    GROUP BY ALL
), compared AS (
    SELECT *, mean - avg(mean) OVER (PARTITION BY network_id, hour_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS excess
    FROM hourly
)
SELECT network_id, station_id, hour(hour_start)::INT AS hour_of_day, count(*) AS hours_compared,
    avg(mean) AS mean_temperature, if(abs(avg(excess)) < 1e-9, 0, avg(excess)) AS mean_excess
FROM compared
WHERE excess IS NOT NULL
GROUP BY network_id, station_id, hour_of_day
