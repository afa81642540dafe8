WITH calendar AS (
    SELECT network_id, unnest(generate_series(min(data_date), max(data_date), INTERVAL 1 DAY))::DATE AS data_date
    FROM raw_documents
    GROUP BY network_id
), days AS (
    SELECT network_id, data_date, count(parameter) AS feed_count, list(coalesce(parameter, '')) AS feeds,
        max(ingestion_timestamp) AS loaded_at
    FROM calendar LEFT JOIN raw_documents USING (network_id, data_date)
    GROUP BY ALL
)
SELECT network_id, data_date,
    CASE WHEN status IS NULL THEN 'never_run' WHEN status = 'failed' THEN 'failed'
        WHEN status <> 'completed' THEN 'interrupted' WHEN loaded_at > completed_at THEN 'reloaded' END AS reason,
    feed_count,
    coalesce(array_to_string([feed FOR feed IN ['four-day-forecast', 'humidity', 'pm25', 'psi', 'rainfall',
        'temperature', 'twenty-four-hour-forecast', 'two-hour-forecast', 'uv-index', 'wind-direction', 'wind-speed']
        IF NOT list_contains(feeds, feed)], ','), '') AS missing_feeds
FROM days LEFT JOIN transform_ledger USING (network_id, data_date)
WHERE reason IS NOT NULL
