SELECT network_id, min(data_date) AS first_date, max(data_date) AS last_date
FROM raw_documents
GROUP BY ALL
