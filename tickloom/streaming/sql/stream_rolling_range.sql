SELECT pair, time_bucket(INTERVAL 5 MINUTE, ingested_at) - to_minutes(5 * steps_back) AS window_start,
       window_start + INTERVAL 30 MINUTE AS window_end,
       count(*) AS tick_count, min(price) AS low_price, max(price) AS high_price,
       round((high_price / low_price - 1) * 100, 4) AS range_pct, range_pct >= 1 AS is_swing
FROM $distinct_ticks, range(6) AS slides (steps_back)
WHERE price > 0
GROUP BY pair, window_start
