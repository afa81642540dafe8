WITH station_days AS (
    SELECT network_id, station_id, observed_at::DATE AS day, max(value) AS high, min(value) AS low
    FROM measurements
    WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50
    GROUP BY ALL
), observed AS (
    SELECT network_id, day, avg(high) AS high, avg(low) AS low FROM station_days GROUP BY ALL
), errors AS (
    SELECT network_id, (day - issued_at::DATE)::INT AS lead_days, unnest(['high', 'low']) AS measure,
        unnest([temperature_high - high, temperature_low - low]) AS error
    FROM (SELECT *, forecast_date::DATE AS day FROM daily_outlooks) JOIN observed USING (network_id, day)
)
SELECT network_id, lead_days, measure, count(*) AS forecasts, if(abs(avg(error)) < 1e-9, 0, avg(error)) AS bias,
    if(avg(abs(error)) < 1e-9, 0, avg(abs(error))) AS mae,
    if(avg(error * error) < 1e-18, 0, sqrt(avg(error * error))) AS rmse
FROM errors
WHERE isfinite(error)
GROUP BY network_id, lead_days, measure
