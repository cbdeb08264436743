WITH closes AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, ingested_at) AS window_start
    FROM $distinct_ticks
    WHERE volume_today IS NOT NULL AND trades_today IS NOT NULL
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY pair, window_start)
), steps AS (
    SELECT *, volume_today - lag(volume_today) OVER same_day AS more_volume,
           trades_today - lag(trades_today) OVER same_day AS more_trades,
           coalesce(more_volume < 0 OR more_trades < 0, true) AS is_restart
    FROM closes
    WINDOW same_day AS (PARTITION BY pair, event_date ORDER BY window_start)
)
SELECT pair, window_start, if(is_restart, volume_today, more_volume) AS traded_volume,
       if(is_restart, trades_today, more_trades) AS trade_count, is_restart
FROM steps
