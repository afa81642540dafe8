WITH facts AS (
    SELECT network_id, 'measurements' AS table_name, observed_at::DATE AS day FROM measurements
    UNION ALL SELECT network_id, 'area_forecasts', issued_at::DATE FROM area_forecasts
    UNION ALL SELECT network_id, 'daily_outlooks', issued_at::DATE FROM daily_outlooks
), expected AS (
    SELECT network_id, unnest(['measurements', 'area_forecasts', 'daily_outlooks']) AS table_name
    FROM (SELECT DISTINCT network_id FROM facts)
)
SELECT network_id, table_name, count(*) FILTER (day BETWEEN '2024-02-10' AND '2024-02-20') AS rows_between,
    count(*) FILTER (day >= '2024-02-10') AS rows_from_start, count(*) FILTER (day <= '2024-02-20') AS rows_to_end,
    count(day) AS rows_total
FROM expected LEFT JOIN facts USING (network_id, table_name)
GROUP BY ALL
