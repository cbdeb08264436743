WITH market AS (FROM $lookback_price_change WHERE pair = 'XBTUSD' AND percent_change IS NOT NULL)
SELECT alerts.pair, alert_time, alert_type, alerts.percent_change, pct_from_vwap, vwap_position,
       direction AS prior_direction,
       CASE WHEN market.ingested_at >= alert_time - INTERVAL 5 MINUTE THEN market.percent_change END
           AS benchmark_change,
       coalesce(if(alert_type = 'DROP', benchmark_change <= -1, benchmark_change >= 1), false) AS with_market
FROM $gold_alerts alerts
JOIN $gold_vwap_deviation own ON own.pair = alerts.pair AND own.ingested_at = alert_time
LEFT JOIN $gold_ohlc candle ON candle.pair = alerts.pair AND window_end = time_bucket(INTERVAL 30 MINUTE, alert_time)
ASOF LEFT JOIN market ON alert_time >= market.ingested_at
