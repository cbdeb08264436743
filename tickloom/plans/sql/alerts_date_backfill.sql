WITH timely AS (FROM ticks WHERE arrived_at <= ingested_at + INTERVAL 5 MINUTE)
SELECT * FROM $gold_alerts WHERE event_date BETWEEN '2026-03-03' AND '2026-03-05'
UNION ALL
SELECT * FROM (WITH ticks AS (FROM timely) SELECT * FROM $gold_alerts)
WHERE event_date NOT BETWEEN '2026-03-03' AND '2026-03-05'
