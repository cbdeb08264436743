-- The daily totals of silver and gold, all built in full from "staged".
WITH ticks AS $silver_of_staged
SELECT model, event_date, count(*) AS row_count, coalesce(sum(control), 0) AS value_sum,
       coalesce(sum(detail), 0)::BIGINT AS detail_sum
FROM (
    SELECT 'silver_prices' AS model, event_date, price AS control, seconds_since_last_tick AS detail FROM ticks
    UNION ALL SELECT 'gold_ohlc', event_date, close_price, tick_count FROM $gold_ohlc
    UNION ALL SELECT 'gold_alerts', event_date, reference_price, actual_lookback_minutes FROM $gold_alerts
    UNION ALL SELECT 'gold_vwap_deviation', event_date, vwap_24h, 0 FROM $gold_vwap_deviation
    UNION ALL SELECT 'gold_price_index', event_date, eth_price, 0 FROM $gold_price_index
)
GROUP BY ALL
