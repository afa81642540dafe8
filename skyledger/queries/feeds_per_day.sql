SELECT network_id, data_date, string_agg(parameter, ',' ORDER BY parameter) AS feeds,
    max(ingestion_timestamp) AS last_loaded_at
FROM raw_documents
GROUP BY ALL
