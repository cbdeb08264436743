SELECT pair, min(ingested_at) AS run_start, max(ingested_at) AS run_end, count(*) AS tick_count, volume_24h
FROM (
    SELECT *, row_number() OVER (PARTITION BY pair ORDER BY ingested_at)
              - row_number() OVER (PARTITION BY pair, volume_24h, trades_24h, vwap_24h ORDER BY ingested_at) AS run
    FROM $distinct_ticks
)
GROUP BY pair, volume_24h, trades_24h, vwap_24h, run
HAVING tick_count >= 3 AND run_end >= run_start + INTERVAL 5 MINUTE
