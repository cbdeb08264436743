WITH arrivals AS $ticks_by_run, finished_runs AS (SELECT unnest([1, 2, 3]))
SELECT * EXCLUDE (written_run) FROM $alerts_by_run
QUALIFY written_run = max(written_run) OVER (PARTITION BY pair, alert_time)
