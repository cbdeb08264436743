-- One row per complete bronze row and staging column: the raw value's kind and what it reads as.
WITH complete AS (
    SELECT row_number() OVER () AS row_id, pair, ingestion_time,
           CASE WHEN json_valid(data) THEN data::JSON END AS doc
    FROM bronze_raw
    WHERE pair IS NOT NULL AND data IS NOT NULL AND ingestion_time IS NOT NULL
), fields (column_name, path, is_whole) AS (
    VALUES ('price', '$.c[0]', false), ('last_trade_volume', '$.c[1]', false),
           ('volume_today', '$.v[0]', false), ('volume_24h', '$.v[1]', false),
           ('vwap_today', '$.p[0]', false), ('vwap_24h', '$.p[1]', false),
           ('trades_today', '$.t[0]', true), ('trades_24h', '$.t[1]', true),
           ('low_today', '$.l[0]', false), ('low_24h', '$.l[1]', false),
           ('high_today', '$.h[0]', false), ('high_24h', '$.h[1]', false),
           ('open_today', '$.o', false),
           ('ask_price', '$.a[0]', false), ('ask_whole_lot_volume', '$.a[1]', true),
           ('bid_price', '$.b[0]', false), ('bid_whole_lot_volume', '$.b[1]', true)
)
SELECT row_id, pair, ingestion_time, column_name,
       json_type(doc, path) AS kind,
       trim(json_extract_string(doc, path), ' ') AS raw,
       CASE WHEN NOT is_whole AND regexp_full_match(raw, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(raw AS DOUBLE))
            THEN try_cast(raw AS DOUBLE) END AS as_double,
       CASE WHEN is_whole AND regexp_full_match(raw, '[+-]?\d+') THEN try_cast(raw AS BIGINT) END AS as_bigint
FROM complete, fields
