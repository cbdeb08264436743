-- One row per row of each gold table, with its control value.
SELECT 'gold_ohlc' AS model, event_date, close_price AS control FROM $gold_ohlc
UNION ALL SELECT 'gold_alerts', event_date, reference_price FROM $gold_alerts
UNION ALL SELECT 'gold_vwap_deviation', event_date, vwap_24h FROM $gold_vwap_deviation
UNION ALL SELECT 'gold_price_index', event_date, eth_price FROM $gold_price_index
