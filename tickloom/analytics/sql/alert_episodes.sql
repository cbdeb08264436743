WITH flagged AS (
    SELECT *, coalesce(alert_type <> lag(alert_type) OVER in_order
                       OR alert_time > lag(alert_time) OVER in_order + INTERVAL 5 MINUTE, true) AS opens
    FROM $gold_alerts
    WINDOW in_order AS (PARTITION BY pair ORDER BY alert_time)
)
SELECT pair, min(alert_time) AS episode_start, max(alert_time) AS episode_end, alert_type, count(*) AS alert_count,
       first(percent_change ORDER BY abs(percent_change) DESC) AS peak_change,
       first(alert_time ORDER BY abs(percent_change) DESC, alert_time) AS peak_time
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY pair ORDER BY alert_time) AS episode FROM flagged)
GROUP BY pair, alert_type, episode
