WITH RECURSIVE alerts AS MATERIALIZED $gold_alerts,
sent (pair, alert_type, alert_time, send_no) AS (
    SELECT pair, alert_type, min(alert_time), 1::BIGINT FROM alerts GROUP BY pair, alert_type
    UNION ALL
    SELECT pair, alert_type, min(alerts.alert_time), send_no + 1
    FROM sent JOIN alerts USING (pair, alert_type)
    WHERE alerts.alert_time >= sent.alert_time + INTERVAL 30 MINUTE
    GROUP BY pair, alert_type, send_no
)
SELECT pair, sent.alert_time, alert_type, first(percent_change ORDER BY alerts.alert_time) AS percent_change,
       send_no, count(*) - 1 AS suppressed
FROM sent JOIN alerts USING (pair, alert_type)
WHERE alerts.alert_time >= sent.alert_time AND alerts.alert_time < sent.alert_time + INTERVAL 30 MINUTE
GROUP BY pair, sent.alert_time, alert_type, send_no
