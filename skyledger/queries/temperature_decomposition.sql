WITH hourly AS (
    SELECT network_id, station_id, date_trunc('hour', observed_at) AS hour_start, avg(value) AS temperature
    FROM measurements WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50 GROUP BY ALL
), pairs AS (
    SELECT own.*, near.temperature AS other,
        IF(abs(date_diff('hour', own.hour_start, near.hour_start)) = 12, 0.5, 1)::DOUBLE AS weight
    FROM hourly own JOIN hourly near USING (network_id, station_id)
    WHERE abs(date_diff('hour', own.hour_start, near.hour_start)) <= 12
), trends AS (
    SELECT network_id, station_id, hour_start, hour(hour_start) AS hour_of_day, any_value(temperature) AS temperature,
        CASE WHEN count(*) >= 20 THEN sum(weight * other) / sum(weight) END AS trend
    FROM pairs GROUP BY ALL
), cycles AS (
    SELECT network_id, station_id, hour_of_day,
        avg(temperature - trend) - avg(avg(temperature - trend)) OVER (PARTITION BY network_id, station_id) AS daily
    FROM trends GROUP BY network_id, station_id, hour_of_day
)
SELECT network_id, station_id, hour_start,
    IF(abs(temperature) < 1e-9, 0, temperature) AS temperature,
    IF(abs(trend) < 1e-9, 0, trend) AS trend,
    IF(abs(daily) < 1e-9, 0, daily) AS daily_cycle,
    IF(abs(temperature - trend - daily) < 1e-9, 0, temperature - trend - daily) AS remainder
FROM trends JOIN cycles USING (network_id, station_id, hour_of_day)
