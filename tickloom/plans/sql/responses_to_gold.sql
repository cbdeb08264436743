WITH bronze_raw AS (
    SELECT pair, data, received_at AS ingestion_time FROM $response_outcomes WHERE outcome = 'PUBLISHED'
), screened AS $screened_ticks,
staged AS (FROM screened WHERE NOT is_rejected),
ticks AS $silver_of_staged,
candle_rows AS $gold_ohlc,
alert_rows AS $gold_alerts
SELECT pair, polls,
       (SELECT count(*) FROM bronze_raw own WHERE own.pair = polled.pair) AS landed,
       (SELECT count(*) FROM screened own WHERE own.pair = polled.pair AND is_rejected) AS quarantined,
       (SELECT count(*) FROM ticks own WHERE own.pair = polled.pair) AS silver_rows,
       (SELECT count(*) FROM candle_rows own WHERE own.pair = polled.pair) AS candles,
       (SELECT count(*) FROM alert_rows own WHERE own.pair = polled.pair) AS alerts,
       (SELECT count(*) FROM ticks own WHERE own.pair = polled.pair AND price > vwap_24h) AS above_vwap,
       (SELECT arg_max(close_price, window_start) FROM candle_rows own WHERE own.pair = polled.pair) AS last_close
FROM (SELECT pair, count(*) AS polls FROM ticker_responses GROUP BY pair) polled
