SELECT pair, ingested_at, price, vwap_24h,
       -- Rounded by its decimal digits, because differences of prices often end on a half.
       round((price - vwap_24h)::VARCHAR::DECIMAL(38, 24), 4)::DOUBLE AS price_vs_vwap,
       CASE WHEN vwap_24h <> 0 THEN round((price / vwap_24h - 1) * 100, 4) END AS pct_from_vwap,
       CASE sign(price - vwap_24h) WHEN 1 THEN 'ABOVE_VWAP' WHEN -1 THEN 'BELOW_VWAP' ELSE 'AT_VWAP' END
           AS vwap_position,
       event_date
FROM $distinct_ticks
