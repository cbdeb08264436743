-- The candles of every length listed in "intervals".
SELECT interval_minutes, pair,
       time_bucket(to_minutes(interval_minutes), ingested_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       window_start + to_minutes(interval_minutes) AS window_end,
       first(price ORDER BY ingested_at) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY ingested_at) AS close_price,
       last(volume_24h ORDER BY ingested_at) AS volume_at_close,
       count(*) AS tick_count,
       DATE '1970-01-01' + (epoch_us(window_start) // 86400000000)::INT AS event_date,
       CASE WHEN open_price <> 0 THEN round((close_price / open_price - 1) * 100, 4) END AS pct_change,
       CASE sign(close_price - open_price) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'FLAT' END AS direction
FROM $distinct_ticks, intervals
GROUP BY interval_minutes, pair, window_start
