SELECT btc_time AS ingested_at, btc_price, eth_price, btc_indexed, eth_indexed, event_date
FROM $indexed_matches
