SELECT pair, ingested_at AS alert_time, price AS current_price, reference_price, reference_time,
       actual_lookback_minutes, percent_change,
       if(percent_change < 0, 'DROP', 'SPIKE') AS alert_type,
       is_gap_comparison,
       DATE '1970-01-01' + (epoch_us(ingested_at) // 86400000000)::INT AS event_date
FROM $lookback_price_change
WHERE abs(percent_change) >= 1
