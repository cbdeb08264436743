SELECT pair, ingestion_time, count(*) AS copies, count(DISTINCT data) AS variants, variants > 1 AS is_conflict
FROM bronze_raw
WHERE pair IS NOT NULL AND data IS NOT NULL AND ingestion_time IS NOT NULL
GROUP BY pair, ingestion_time
HAVING copies > 1
