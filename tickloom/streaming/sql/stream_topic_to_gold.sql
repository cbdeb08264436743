WITH lines AS (SELECT payload AS line FROM topic_records),
bronze_raw AS (SELECT pair, data, ingestion_time FROM $parsed_lines),
ticks AS $silver_prices,
figures AS (
    SELECT pair, ingested_at AS time, seconds_since_last_tick AS gap, NULL AS label FROM ticks
    UNION ALL SELECT pair, alert_time, NULL, alert_type FROM $gold_alerts
    UNION ALL SELECT pair, ingested_at, NULL, vwap_position FROM $gold_vwap_deviation
)
SELECT candle.pair, window_start, open_price, high_price, low_price, close_price, tick_count, direction,
       coalesce(sum(gap), 0)::BIGINT AS gap_seconds, count(*) FILTER (label = 'DROP') AS drops,
       count(*) FILTER (label = 'SPIKE') AS spikes, count(*) FILTER (label = 'ABOVE_VWAP') AS above_vwap
FROM $gold_ohlc candle
JOIN figures ON figures.pair = candle.pair AND time >= window_start AND time < window_end
GROUP BY ALL
