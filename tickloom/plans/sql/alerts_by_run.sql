-- The alerts that each run computes from "arrivals". Run 2 counts only if it is in "finished_runs".
WITH run_1 AS (
    WITH ticks AS (FROM arrivals WHERE first_run = 1)
    SELECT *, 1 AS written_run FROM $gold_alerts
), runs_1_2 AS (
    WITH ticks AS (FROM arrivals WHERE first_run <= 2 AND 2 IN (FROM finished_runs) AND coalesce(
        ingested_at >= (SELECT max(alert_time) - INTERVAL 35 MINUTE FROM run_1), true))
    SELECT * FROM run_1 UNION ALL SELECT *, 2 FROM $gold_alerts
), run_3 AS (
    WITH ticks AS (FROM arrivals WHERE coalesce(
        ingested_at >= (SELECT max(alert_time) - INTERVAL 35 MINUTE FROM runs_1_2), true))
    SELECT *, 3 FROM $gold_alerts
)
SELECT * FROM runs_1_2 UNION ALL SELECT * FROM run_3
