-- The screened rows, each with the first of the three runs that sees its file.
WITH all_lines AS (
    WITH lines AS (SELECT * FROM bronze_lines WHERE ends_with(file_path, '.jsonl'))
    SELECT *, CASE WHEN flushed_at < TIMESTAMPTZ '2026-03-03 00:10:00+00' THEN 1
                   WHEN flushed_at < TIMESTAMPTZ '2026-03-05 12:10:00+00' THEN 2 ELSE 3 END AS first_run
    FROM $parsed_lines
)
(WITH bronze_raw AS (FROM all_lines WHERE first_run = 1) SELECT *, 1 AS first_run FROM $screened_ticks)
UNION ALL
(WITH bronze_raw AS (FROM all_lines WHERE first_run = 2) SELECT *, 2 AS first_run FROM $screened_ticks)
UNION ALL
(WITH bronze_raw AS (FROM all_lines WHERE first_run = 3) SELECT *, 3 AS first_run FROM $screened_ticks)
