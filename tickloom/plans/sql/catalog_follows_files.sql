WITH lines AS (
    SELECT *, min(flushed_at) OVER (PARTITION BY file_path) AS opened_at
    FROM bronze_lines WHERE ends_with(file_path, '.jsonl')
), present AS (
    SELECT unnest(CASE WHEN opened_at < TIMESTAMPTZ '2026-03-03 00:10:00+00' THEN [3]
                       WHEN opened_at < TIMESTAMPTZ '2026-03-05 12:10:00+00' THEN [2, 3, 4]
                       ELSE [3, 4] END) AS step_no, pair, data, ingestion_time
    FROM $parsed_lines WHERE is_object
-- The step rides through staging in front of the pair.
), bronze_raw AS (SELECT step_no || pair AS pair, data, ingestion_time FROM present),
seen AS (
    SELECT step_no, 'bronze' AS object_name, pair, ingestion_time AS time, NULL::DOUBLE AS price FROM present
    UNION ALL
    SELECT pair[1]::INT, 'staging', pair, ingested_at, price FROM $stage_ticks
)
SELECT step_no, object_name, count(seen.step_no) AS row_count, count(DISTINCT pair) AS pair_count,
       min(time) AS first_time, max(time) AS last_time,
       if(object_name = 'staging', coalesce(sum(price), 0), NULL) AS price_sum
FROM (VALUES (1), (2), (3), (4)) steps (step_no)
CROSS JOIN (VALUES ('bronze'), ('staging')) objects (object_name)
LEFT JOIN seen USING (step_no, object_name)
GROUP BY step_no, object_name
