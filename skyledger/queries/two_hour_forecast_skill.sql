WITH rain AS (SELECT * FROM measurements WHERE parameter = 'rainfall' AND value BETWEEN 0 AND 200),
sites AS (SELECT * FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
centres AS (SELECT * FROM areas WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
distances AS (
    SELECT network_id, a.name AS area, station_id,
        2 * 6371 * asin(least(1, sqrt(pow(sin(radians(s.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(s.latitude))
            * pow(sin(radians(s.longitude - a.longitude) / 2), 2)))) AS km
    FROM centres a JOIN (SELECT * FROM sites SEMI JOIN rain USING (network_id, station_id)) s USING (network_id)
), gauges AS (
    SELECT network_id, area, first(station_id ORDER BY km, station_id) AS gauge_id FROM distances GROUP BY ALL
), verdicts AS (
    SELECT forecast_id, f.network_id, area, gauge_id, max(r.value) > 0 AS was_wet,
        regexp_matches(translate(forecast_text, 'RAINSHOWE', 'rainshowe'), 'rain|shower') AS says_wet
    FROM area_forecasts f LEFT JOIN gauges USING (network_id, area)
    LEFT JOIN rain r ON r.network_id = f.network_id AND r.station_id = gauge_id
        AND r.observed_at > valid_from AND r.observed_at <= valid_to
    GROUP BY ALL
)
SELECT network_id, area, gauge_id, count(*) FILTER (says_wet AND was_wet) AS hits,
    count(*) FILTER (was_wet AND NOT says_wet) AS misses, count(*) FILTER (says_wet AND NOT was_wet) AS false_alarms,
    count(*) FILTER (NOT says_wet AND NOT was_wet) AS correct_dry, count(*) FILTER (was_wet IS NULL) AS unverified,
    hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM verdicts
GROUP BY network_id, area, gauge_id
