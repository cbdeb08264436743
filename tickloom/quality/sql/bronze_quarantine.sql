WITH lines AS (SELECT * FROM bronze_lines WHERE ends_with(file_path, '.jsonl'))
SELECT file_path, line_no,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'BLANK'
            WHEN NOT is_object THEN 'MALFORMED'
            WHEN pair IS NULL THEN 'NO_PAIR'
            WHEN data IS NULL THEN 'NO_DATA'
            WHEN time_text IS NULL THEN 'NO_TIME'
            WHEN ingestion_time IS NULL THEN 'BAD_TIME' END AS reason,
       line
FROM $parsed_lines
WHERE reason IS NOT NULL
