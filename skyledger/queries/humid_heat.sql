WITH temperatures AS (
    SELECT * FROM measurements WHERE parameter = 'temperature' AND value BETWEEN -10 AND 50
), humidities AS (
    SELECT * FROM measurements WHERE parameter = 'humidity' AND value > 0 AND value <= 100
), flanked AS (
    SELECT t.network_id, t.station_id, t.observed_at, t.value AS temperature, e.value AS earlier, l.value AS later,
        coalesce(date_diff('microsecond', e.observed_at, t.observed_at) / 1e6, 1e9) AS seconds_since,
        coalesce(date_diff('microsecond', t.observed_at, l.observed_at) / 1e6, 1e9) AS seconds_until
    FROM temperatures t
    ASOF LEFT JOIN humidities e
        ON t.network_id = e.network_id AND t.station_id = e.station_id AND t.observed_at >= e.observed_at
    ASOF LEFT JOIN humidities l
        ON t.network_id = l.network_id AND t.station_id = l.station_id AND t.observed_at <= l.observed_at
), paired AS (
    SELECT *, CASE WHEN seconds_since <= least(seconds_until, 300) THEN earlier
        WHEN seconds_until <= 300 THEN later END AS humidity,
        ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) AS g
    FROM flanked
)
SELECT network_id, station_id, observed_at, temperature, humidity, 243.12 * g / (17.62 - g) AS dew_point,
    temperature + 5 / 9 * (6.112 * exp(g) - 10) AS humidex
FROM paired
