SELECT *
FROM (
    SELECT pair, event_date, first(open_price ORDER BY window_start) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           last(close_price ORDER BY window_start) AS close_price, sum(tick_count)::BIGINT AS tick_count,
           count(*) FILTER (direction = 'UP') AS up_candles, count(*) FILTER (direction = 'DOWN') AS down_candles
    FROM $gold_ohlc
    GROUP BY pair, event_date
)
JOIN (
    SELECT pair, event_date,
           count(*) FILTER (percent_change <= -1) AS drops, count(*) FILTER (percent_change >= 1) AS spikes,
           count(*) FILTER (vwap_position = 'ABOVE_VWAP') / count(*) AS above_vwap_share,
           last(vwap_position ORDER BY ingested_at) AS last_vwap_position
    FROM $gold_vwap_deviation JOIN $lookback_price_change USING (pair, ingested_at)
    GROUP BY pair, event_date
) USING (pair, event_date)
