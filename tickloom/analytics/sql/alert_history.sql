SELECT row_number() OVER (ORDER BY alert_time DESC, pair)::INT AS list_position, *
FROM $gold_alerts
QUALIFY list_position <= 100
