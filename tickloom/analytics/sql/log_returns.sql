-- Each pair's log return between the closes of adjacent five-minute windows.
WITH closes AS (
    SELECT pair, event_date, time_bucket(INTERVAL 5 MINUTE, ingested_at) AS window_start,
           arg_max(price, ingested_at) AS price
    FROM $distinct_ticks
    WHERE price > 0
    GROUP BY pair, event_date, window_start
)
SELECT now.pair, now.event_date, now.window_start, ln(now.price / earlier.price) AS log_return
FROM closes now
JOIN closes earlier ON earlier.pair = now.pair AND earlier.window_start + INTERVAL 5 MINUTE = now.window_start
