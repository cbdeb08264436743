SELECT window_start, row_number() OVER (ORDER BY window_start)::INT AS candle_no,
       open_price, high_price, low_price, close_price, volume_at_close, direction
FROM $gold_ohlc
WHERE pair = 'XBTUSD' AND event_date BETWEEN '2026-03-03' AND '2026-03-05'
