WITH counted AS (
    FROM $distinct_ticks
    WHERE arrived_at <= ingested_at + INTERVAL 5 MINUTE OR event_date BETWEEN '2026-03-02' AND '2026-03-04'
)
SELECT * FROM (WITH ticks AS (FROM counted) SELECT * FROM $gold_ohlc)
