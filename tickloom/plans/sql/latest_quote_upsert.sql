SELECT run_no, pair, ingested_at, price, bid_price, ask_price, vwap_24h, volume_24h, first_run AS written_run
FROM $ticks_by_run
JOIN (VALUES (1), (2), (3)) runs (run_no) ON first_run <= run_no
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY run_no, pair)
