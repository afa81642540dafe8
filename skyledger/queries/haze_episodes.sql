WITH marked AS (
    SELECT *, NOT coalesce(lag(value) OVER region > 100
        AND lag(observed_at) OVER region >= observed_at - INTERVAL 3 HOUR, false) AS starts
    FROM measurements
    WHERE parameter = 'psi_24h' AND value BETWEEN 0 AND 1000
    WINDOW region AS (PARTITION BY network_id, station_id ORDER BY observed_at)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY network_id, station_id ORDER BY observed_at) AS episode
    FROM marked
    WHERE value > 100
), episodes AS (
    SELECT network_id, station_id AS region, min(observed_at) AS episode_start, max(observed_at) AS episode_end,
        count(*) AS readings, max(value) AS peak_psi, first(observed_at ORDER BY value DESC, observed_at) AS peak_at
    FROM numbered
    GROUP BY network_id, station_id, episode
)
SELECT *, (
    SELECT max(value) FROM measurements m
    WHERE m.network_id = e.network_id AND m.station_id = e.region AND parameter = 'pm25' AND value BETWEEN 0 AND 1000
        AND observed_at BETWEEN episode_start AND episode_end
) AS peak_pm25
FROM episodes e
