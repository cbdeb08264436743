SELECT pair,
       max(as_double) FILTER (column_name = 'price') AS price,
       max(as_double) FILTER (column_name = 'last_trade_volume') AS last_trade_volume,
       max(as_double) FILTER (column_name = 'volume_today') AS volume_today,
       max(as_double) FILTER (column_name = 'volume_24h') AS volume_24h,
       max(as_double) FILTER (column_name = 'vwap_today') AS vwap_today,
       max(as_double) FILTER (column_name = 'vwap_24h') AS vwap_24h,
       max(as_bigint) FILTER (column_name = 'trades_today') AS trades_today,
       max(as_bigint) FILTER (column_name = 'trades_24h') AS trades_24h,
       max(as_double) FILTER (column_name = 'low_today') AS low_today,
       max(as_double) FILTER (column_name = 'low_24h') AS low_24h,
       max(as_double) FILTER (column_name = 'high_today') AS high_today,
       max(as_double) FILTER (column_name = 'high_24h') AS high_24h,
       max(as_double) FILTER (column_name = 'open_today') AS open_today,
       max(as_double) FILTER (column_name = 'ask_price') AS ask_price,
       max(as_bigint) FILTER (column_name = 'ask_whole_lot_volume') AS ask_whole_lot_volume,
       max(as_double) FILTER (column_name = 'bid_price') AS bid_price,
       max(as_bigint) FILTER (column_name = 'bid_whole_lot_volume') AS bid_whole_lot_volume,
       -- Rounded by its decimal digits, because differences of prices often end on a half.
       round((ask_price - bid_price)::VARCHAR::DECIMAL(38, 24), 4)::DOUBLE AS bid_ask_spread,
       ingestion_time AS ingested_at,
       DATE '1970-01-01' + (epoch_us(ingestion_time) // 86400000000)::INT AS event_date
FROM $ticker_values
GROUP BY row_id, pair, ingestion_time
