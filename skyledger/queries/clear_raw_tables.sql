SELECT 'raw_documents' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM raw_documents
UNION ALL SELECT 'load_ledger', count(*), 0 FROM load_ledger
UNION ALL SELECT 'landing_files', count(*), count(*) FROM landing_files
UNION ALL SELECT 'download_ledger', count(*), count(*) FROM download_ledger
UNION ALL SELECT 'transform_ledger', count(*), count(*) FROM transform_ledger
