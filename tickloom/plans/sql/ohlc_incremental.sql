WITH arrivals AS $ticks_by_run
SELECT * EXCLUDE (written_run) FROM $candles_by_run
QUALIFY written_run = max(written_run) OVER (PARTITION BY pair, window_start)
