WITH station_days AS (
    SELECT network_id, station_id, observed_at::DATE AS day, max(value) AS high
    FROM measurements
    WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50
    GROUP BY ALL
), forecasts AS (
    SELECT network_id, forecast_date::DATE AS day, last(temperature_high ORDER BY issued_at) AS forecast_high
    FROM daily_outlooks
    WHERE temperature_high BETWEEN -10 AND 50 AND forecast_date = (issued_at::DATE + 1)::TIMESTAMP
    GROUP BY ALL
), lines AS (
    SELECT network_id, station_id, count(*) AS training_days, avg(high) AS mean_high,
        avg(forecast_high) AS mean_forecast,
        if(min(forecast_high) = max(forecast_high), 1, regr_slope(high, forecast_high)) AS slope
    FROM station_days JOIN forecasts USING (network_id, day)
    WHERE day < '2024-02-22'
    GROUP BY network_id, station_id
)
SELECT network_id, station_id, day AS forecast_day, training_days, forecast_high,
    mean_high + slope * (forecast_high - mean_forecast) AS predicted_high, high AS observed_high
FROM lines JOIN forecasts USING (network_id) LEFT JOIN station_days USING (network_id, station_id, day)
WHERE training_days >= 5 AND day >= '2024-02-22'
