WITH intervals AS (SELECT unnest([5, 7, 60, 1440]) AS interval_minutes)
SELECT * FROM $candles_per_interval
