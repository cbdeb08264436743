SELECT pair, ingested_at,
       lag(ingested_at) OVER (PARTITION BY pair ORDER BY ingested_at) AS previous_ingested_at,
       (epoch_us(ingested_at) - epoch_us(previous_ingested_at)) // 1000000 AS seconds_since_last_tick
FROM $distinct_ticks
