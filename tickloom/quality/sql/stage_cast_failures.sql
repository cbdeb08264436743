SELECT column_name,
       count(*) FILTER (is_read) AS readable,
       count(*) FILTER (is_scalar AND NOT is_read) AS unreadable,
       count(*) FILTER (NOT is_scalar) AS missing,
       min(ingestion_time) FILTER (is_scalar AND NOT is_read) AS first_unreadable_at
FROM unnest(['price', 'last_trade_volume', 'volume_today', 'volume_24h', 'vwap_today', 'vwap_24h',
             'trades_today', 'trades_24h', 'low_today', 'low_24h', 'high_today', 'high_24h', 'open_today',
             'ask_price', 'ask_whole_lot_volume', 'bid_price', 'bid_whole_lot_volume']) AS names (column_name)
LEFT JOIN (
    SELECT *, as_double IS NOT NULL OR as_bigint IS NOT NULL AS is_read,
           coalesce(kind, 'NULL') NOT IN ('NULL', 'ARRAY', 'OBJECT') AS is_scalar
    FROM $ticker_values
) USING (column_name)
GROUP BY column_name
