WITH first_silver AS (
    WITH bronze_raw AS $scan_bronze_files
    SELECT *, price IS NULL OR pair NOT IN ('XBTUSD', 'ETHUSD') AS offends FROM $silver_prices
), staged AS (FROM first_silver WHERE NOT offends),
ticks AS $silver_of_staged,
stored_rows AS (
    SELECT *, NULL::BIGINT AS gap FROM $gold_rows
    UNION ALL SELECT 'silver_prices', event_date, price, seconds_since_last_tick FROM ticks
    UNION ALL SELECT 'quarantine', event_date, price, NULL FROM first_silver WHERE offends
)
SELECT model,
       CASE WHEN model = 'quarantine' THEN NULL WHEN NOT EXISTS (FROM first_silver WHERE offends) THEN 'OK'
            WHEN model = 'silver_prices' THEN 'FAILED' ELSE 'SKIPPED' END AS first_status,
       if(model = 'quarantine', NULL, 'OK') AS final_status,
       count(event_date) AS row_count, coalesce(sum(control), 0) AS value_sum,
       if(model = 'silver_prices', coalesce(sum(gap), 0), NULL)::BIGINT AS gap_seconds
FROM unnest(['quarantine', 'silver_prices', 'gold_ohlc', 'gold_alerts', 'gold_vwap_deviation',
             'gold_price_index']) AS models (model)
LEFT JOIN stored_rows USING (model)
GROUP BY model
