WITH intervals AS (SELECT 30 AS interval_minutes)
SELECT * EXCLUDE (interval_minutes) FROM $candles_per_interval
