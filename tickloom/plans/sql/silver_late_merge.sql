SELECT pair, ingested_at, price, event_date,
       lag(ingested_at) OVER in_order AS previous_ingested_at,
       (epoch_us(ingested_at) - epoch_us(previous_ingested_at)) // 1000000 AS seconds_since_last_tick,
       first_run AS inserted_run,
       greatest(first_run, lag(first_run) OVER in_order) AS updated_run
FROM $ticks_by_run
WINDOW in_order AS (PARTITION BY pair ORDER BY ingested_at)
