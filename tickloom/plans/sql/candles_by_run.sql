-- The candles that each run computes from "arrivals".
WITH run_1 AS (
    WITH ticks AS (FROM arrivals WHERE first_run = 1)
    SELECT *, 1 AS written_run FROM $gold_ohlc
), runs_1_2 AS (
    WITH ticks AS (FROM arrivals WHERE first_run <= 2 AND coalesce(
        ingested_at >= (SELECT max(window_start) - INTERVAL 60 MINUTE FROM run_1), true))
    SELECT * FROM run_1 UNION ALL SELECT *, 2 FROM $gold_ohlc
), run_3 AS (
    WITH ticks AS (FROM arrivals WHERE coalesce(
        ingested_at >= (SELECT max(window_start) - INTERVAL 60 MINUTE FROM runs_1_2), true))
    SELECT *, 3 FROM $gold_ohlc
)
SELECT * FROM runs_1_2 UNION ALL SELECT * FROM run_3
