SELECT alerts.pair, alert_time, alert_type, current_price,
       min(later.ingested_at) AS later_time, arg_min(later.price, later.ingested_at) AS later_price,
       CASE WHEN current_price > 0 THEN round((later_price / current_price - 1) * 100, 4) END AS later_change,
       CASE sign(later_change) * if(alert_type = 'SPIKE', 1, -1)
            WHEN 1 THEN 'CONTINUED' WHEN 0 THEN 'UNCHANGED' WHEN -1 THEN 'REVERSED' ELSE 'UNKNOWN' END AS outcome
FROM $gold_alerts alerts
LEFT JOIN (FROM ticks WHERE price > 0) later
       ON later.pair = alerts.pair
      AND later.ingested_at BETWEEN alert_time + INTERVAL 30 MINUTE AND alert_time + INTERVAL 60 MINUTE
GROUP BY alerts.pair, alert_time, alert_type, current_price
