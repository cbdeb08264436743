WITH lines AS (SELECT topic_partition, record_offset, payload AS line FROM topic_records),
records AS (SELECT *, topic_partition || '/' || record_offset AS record FROM $parsed_lines),
-- The record's name rides through staging in place of its pair.
bronze_raw AS (SELECT record AS pair, data, ingestion_time FROM records)
SELECT topic_partition, record_offset,
       CASE WHEN NOT is_object THEN 'MALFORMED'
            WHEN records.pair IS NULL OR data IS NULL OR ingestion_time IS NULL THEN 'INCOMPLETE'
            WHEN price IS NULL THEN 'NO_PRICE'
            ELSE 'OK' END AS status,
       CASE WHEN price IS NOT NULL THEN records.pair END AS pair,
       ingested_at, price, vwap_24h, volume_24h, bid_ask_spread
FROM records
LEFT JOIN $stage_ticks staged ON staged.pair = record AND records.pair IS NOT NULL AND price IS NOT NULL
