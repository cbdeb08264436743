WITH bronze_raw AS $scan_bronze_files,
ticks AS $silver_prices,
silver AS (
    SELECT count(*) AS row_count,
           (count(price) < count(*))::INT + (count(*) FILTER (pair NOT IN ('XBTUSD', 'ETHUSD')) > 0)::INT AS failed
    FROM ticks
)
SELECT 'silver_prices' AS model, if(failed = 0, 'OK', 'FAILED') AS status, row_count, failed AS failed_tests
FROM silver
UNION ALL
SELECT model, if(failed = 0, 'OK', 'SKIPPED'), if(failed = 0, count(event_date), NULL), if(failed = 0, 0, NULL)
FROM unnest(['gold_ohlc', 'gold_alerts', 'gold_vwap_deviation', 'gold_price_index']) AS models (model)
LEFT JOIN $gold_rows USING (model), silver
GROUP BY model, failed
