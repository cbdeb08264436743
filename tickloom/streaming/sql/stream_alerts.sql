SELECT * FROM $gold_alerts
