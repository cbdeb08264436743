WITH silver AS $distinct_ticks,
alerts AS $gold_alerts,
checks (model, column_name, test_name, rows_checked, failing_rows, failing_values) AS (
    SELECT 'silver_prices', 'pair', 'not_null', count(*), count(*) - count(pair), 0::BIGINT FROM silver
    UNION ALL
    SELECT 'silver_prices', 'price', 'not_null', count(*), count(*) - count(price), 0 FROM silver
    UNION ALL
    SELECT 'silver_prices', 'ingested_at', 'not_null', count(*), count(*) - count(ingested_at), 0 FROM silver
    UNION ALL
    SELECT 'silver_prices', 'event_date', 'not_null', count(*), count(*) - count(event_date), 0 FROM silver
    UNION ALL
    SELECT 'silver_prices', 'pair', 'accepted_values', count(*), count(other), count(DISTINCT other)
    FROM (SELECT CASE WHEN pair NOT IN ('XBTUSD', 'ETHUSD') THEN pair END AS other FROM silver)
    UNION ALL
    SELECT 'gold_alerts', 'alert_type', 'not_null', count(*), count(*) - count(alert_type), 0 FROM alerts
    UNION ALL
    SELECT 'gold_alerts', 'alert_type', 'accepted_values', count(*), count(other), count(DISTINCT other)
    FROM (SELECT CASE WHEN alert_type NOT IN ('DROP', 'SPIKE') THEN alert_type END AS other FROM alerts)
)
SELECT *, failing_rows = 0 AS passed FROM checks
