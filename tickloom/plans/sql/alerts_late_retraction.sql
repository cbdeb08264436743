WITH arrivals AS $ticks_by_run,
states AS (
    (WITH ticks AS (FROM arrivals WHERE first_run <= 1) SELECT 1 AS run_no, * FROM $gold_alerts)
    UNION ALL
    (WITH ticks AS (FROM arrivals WHERE first_run <= 2) SELECT 2 AS run_no, * FROM $gold_alerts)
    UNION ALL
    (WITH ticks AS (FROM arrivals) SELECT 3 AS run_no, * FROM $gold_alerts)
)
SELECT run_no, pair, alert_time,
       CASE WHEN was.alert_type IS NULL THEN 'INSERT' WHEN now.alert_type IS NULL THEN 'DELETE'
            ELSE 'UPDATE' END AS change_type,
       coalesce(now.reference_time, was.reference_time) AS reference_time,
       coalesce(now.percent_change, was.percent_change) AS percent_change,
       coalesce(now.alert_type, was.alert_type) AS alert_type
FROM states now
FULL JOIN (SELECT * REPLACE (run_no + 1 AS run_no) FROM states WHERE run_no < 3) was
    USING (run_no, pair, alert_time)
WHERE now.reference_time IS DISTINCT FROM was.reference_time
