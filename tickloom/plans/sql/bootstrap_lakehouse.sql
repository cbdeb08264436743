WITH bronze AS $scan_bronze_files,
objects (object_name, kind, row_count) AS (
    SELECT 'bronze', 'EXTERNAL', count(*) FROM bronze
    UNION ALL
    SELECT 'staging', 'VIEW', count(*) FROM bronze WHERE pair IS NOT NULL AND has_data AND ingestion_time IS NOT NULL
    UNION ALL
    SELECT model, 'TABLE', coalesce(sum(row_count), 0)::BIGINT
    FROM unnest(['quarantine', 'silver_prices', 'gold_ohlc', 'gold_alerts', 'gold_vwap_deviation',
                 'gold_price_index']) AS models (model)
    LEFT JOIN $full_build USING (model)
    GROUP BY model
)
SELECT call_no, object_name, kind, call_no = 2 AS existed_before, row_count
FROM objects, (VALUES (1), (2)) calls (call_no)
