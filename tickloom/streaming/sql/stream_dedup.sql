SELECT DISTINCT pair, ingested_at, arrived_at, price, vwap_24h, volume_24h FROM ticks
