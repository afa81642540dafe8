WITH described AS (
    SELECT network_id, folder, file_name, strlen(content) AS size_bytes, sha256(content) AS file_hash,
        CASE WHEN regexp_full_match(file_name, '(?s)[0-9]{8}(_.*)?\.json') AND file_name NOT LIKE '0000%'
            THEN try_strptime(file_name[:8], '%Y%m%d')::DATE END AS data_date,
        CASE WHEN folder IN ('two-hour-forecast', 'twenty-four-hour-forecast', 'four-day-forecast') THEN 'forecast'
            WHEN folder IN ('temperature', 'rainfall', 'humidity', 'wind-speed', 'wind-direction', 'pm25', 'psi',
                'uv-index') THEN 'reading' END AS data_type
    FROM landing_files
)
SELECT f.*, CASE WHEN f.data_type IS NULL THEN 'unsupported' WHEN f.data_date IS NULL THEN 'undated'
    WHEN l.file_hash IS NULL THEN 'new' WHEN l.file_hash = f.file_hash THEN 'unchanged' ELSE 'changed' END AS state
FROM described f
LEFT JOIN load_ledger l ON l.network_id = f.network_id AND l.data_date = f.data_date AND l.parameter = f.folder
