WITH lines AS (SELECT * FROM bronze_lines WHERE ends_with(file_path, '.jsonl'))
SELECT pair, data, ingestion_time, data IS NOT NULL AS has_data
FROM $parsed_lines
WHERE is_object
