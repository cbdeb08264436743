WITH candles AS $gold_ohlc,
grid AS (
    SELECT pair, unnest(generate_series(min(window_start), max(window_start), INTERVAL 30 MINUTE)) AS moment
    FROM candles
    GROUP BY pair
)
SELECT grid.pair, moment AS window_start,
       if(moment > candles.window_start, close_price, open_price) AS open_price,
       if(moment > candles.window_start, close_price, high_price) AS high_price,
       if(moment > candles.window_start, close_price, low_price) AS low_price,
       close_price,
       if(moment > candles.window_start, 0, tick_count) AS tick_count,
       moment > candles.window_start AS is_filled
FROM grid
ASOF JOIN candles ON grid.pair = candles.pair AND moment >= candles.window_start
WHERE moment <= candles.window_start + INTERVAL 120 MINUTE
