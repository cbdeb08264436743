SELECT pair, window_start, close_price,
       list_reduce(closes, lambda ema, latest: 2 / 13 * latest + (1 - 2 / 13) * ema) AS ema_fast,
       list_reduce(closes, lambda ema, latest: 2 / 27 * latest + (1 - 2 / 27) * ema) AS ema_slow
FROM (
    SELECT *, list(close_price) OVER (PARTITION BY pair ORDER BY window_start) AS closes
    FROM $gold_ohlc
    WHERE close_price > 0
)
